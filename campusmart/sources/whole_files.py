"""Read whole files by extension, including hidden files."""

from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.sources import files
from campusmart.sources.scratch import new_scratch_path


def scan_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Return the ``name`` and ``content`` of a file, or each file in a folder, matching the suffix case-insensitively.

    Spark skips file names that start with an underscore or a dot, so those files are read from a staged copy.
    """
    if not (matched_paths := files.glob(spark, path)):
        raise FileNotFoundError(f"There is nothing at {path}")
    staging_folder = new_scratch_path(spark, "visible")
    prefix = f"{basename(staging_folder)}-"
    input_paths = []
    for index, file in enumerate([*matched_paths, *files.glob(spark, f"{path}/*")]):
        if file.lower().endswith(suffix) and not files.is_folder(spark, file):
            if basename(file).startswith(("_", ".")):
                hidden_file = file
                file = f"{staging_folder}/{index}/{prefix}{basename(file)}"
                files.copy(spark, hidden_file, file)
            input_paths.append(files.escape_glob(file))
    file_name = F.replace(F.substring_index("path", "/", -1), F.lit(prefix))
    return (
        spark.read.format("binaryFile")
        .load(input_paths)
        .select(file_name.alias("name"), "content")
    )
