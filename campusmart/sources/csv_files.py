"""Read and write UTF-8 CSV files with a header row, double-quoted fields where needed and quotes escaped by doubling."""

import csv
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from campusmart.operators.ordering import sort_report
from campusmart.schemas import TEXT
from campusmart.sources import files, stored
from campusmart.sources.framing import FramedText
from campusmart.sources.scanners import CSV_RECORDS

_FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DIALECT_OPTIONS = {**_FIELD_OPTIONS, "header": True, "encoding": "UTF-8"}
_READ_OPTIONS = {**_DIALECT_OPTIONS, "multiLine": True, "mode": "FAILFAST"}
_INFERRED_TYPES = ("long", "double", "string")

# ``from_csv`` treats this character as a record terminator.
_SENTINEL_CHAR = "\uffff"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory, using each file's own header and treating empty fields as null.

    Schema columns are matched by header name, and extra columns are ignored. A missing column, a value that does not
    match its type, or an unclosed quote raises an error. Without a schema, all columns are read and numeric types are
    inferred. LF, CRLF and CR line endings may be mixed, and empty lines are skipped. Large files are split across
    tasks, even if they contain multiline values.
    """
    csv_files = CsvFiles(spark, path)
    if schema is not None:
        return csv_files.read(schema).select("row.*")
    column_names = dict.fromkeys(
        name for header in csv_files.headings.values() for name in header
    )
    string_schema = StructType([StructField(name, TEXT) for name in column_names])
    return _infer_column_types(
        csv_files.read(string_schema, optional=column_names).select("row.*")
    )


class CsvFiles:
    """The CSV files at a path. ``headings`` maps each file to its header columns, in file number order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._text = FramedText(spark, path, CSV_RECORDS)
        self.headings = {
            file: tuple(*csv.reader([line or ""]))
            for file, line in self._text.first_lines.items()
        }
        if not self.headings:
            raise FileNotFoundError(f"There is no CSV file with a header at {path}")
        if headerless_files := [
            file for file, header in self.headings.items() if not header
        ]:
            raise ValueError(f"{headerless_files[0]} has no headings in its first line")

    def read(self, schema: StructType, optional: Collection[str] = ()) -> DataFrame:
        """Return ``file_no``, ``place`` and the parsed ``row`` per record. Missing ``optional`` columns are null."""
        file_nos_by_header = defaultdict(list)
        placeholder = F.lit(uuid.uuid4().hex)
        for file_no, (file, header) in enumerate(self.headings.items()):
            if missing_columns := [
                name for name in schema.names if name not in (*header, *optional)
            ]:
                raise ValueError(f"{file} lacks the headings {missing_columns}")
            file_nos_by_header[header].append(str(file_no))

        def parse_record(header: Sequence[str]) -> Column:
            types_by_index = {
                header.index(field.name): field.dataType
                for field in schema
                if field.name in header
            }
            ddl_schema = ", ".join(
                f"_{i} {types_by_index.get(i, TEXT).simpleString()}"
                for i in range(len(header))
            )
            parsed = F.from_csv(
                F.replace("record", F.lit(_SENTINEL_CHAR), placeholder),
                ddl_schema,
                _FIELD_OPTIONS | {"mode": "FAILFAST"},
            )
            return F.when(
                F.expr(f"file_no IN ({', '.join(file_nos_by_header[header])})"), parsed
            )

        def extract_field(field: StructField) -> Column:
            field_paths = (
                f"fields_{n}._{names.index(field.name)}"
                for n, names in enumerate(file_nos_by_header)
                if field.name in names
            )
            value = F.coalesce(*field_paths, F.lit(None).cast(field.dataType))
            return (
                F.replace(value, placeholder, F.lit(_SENTINEL_CHAR))
                if field.dataType == TEXT
                else value
            ).alias(field.name)

        records_df = self._text.records().filter(F.col("place") > 0)
        parsed_df = records_df.withColumns(
            {
                f"fields_{n}": parse_record(header)
                for n, header in enumerate(file_nos_by_header)
            }
        )
        return parsed_df.select(
            "file_no", "place", F.struct(*map(extract_field, schema)).alias("row")
        )


def _infer_column_types(df: DataFrame) -> DataFrame:
    """Cast each column to the first type in ``_INFERRED_TYPES`` that fits all its values across all files."""
    columns = [df[i] for i in range(len(df.columns))]
    type_exprs = (
        F.coalesce(
            *(
                F.when(F.count(column.try_cast(dtype)) == F.count(column), dtype)
                for dtype in _INFERRED_TYPES
            )
        )
        for column in columns
    )
    return df.select(
        *(
            column.cast(dtype)
            for column, dtype in zip(columns, df.agg(*type_exprs).first(), strict=True)
        )
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by this module with exactly these columns. Unlike ``read_csv``, it preserves empty strings."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, enforceSchema=False, nullValue=uuid.uuid4().hex)
        .csv(path)
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new directory of CSV files, each with a header. An empty DataFrame produces one header-only file."""
    df.write.options(**_DIALECT_OPTIONS).csv(folder)


def write_csv_file(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    hidden: Sequence[str] = (),
) -> None:
    """Write a report that fits in one partition as a single new file. ``hidden`` columns are dropped after sorting."""
    spark = df.sparkSession
    with files.folder_for_block(spark, dirname(path), "_writing") as temp_folder:
        write_csv(
            df.repartition(1).sortWithinPartitions(*order_by).drop(*hidden),
            f"{temp_folder}/rows",
        )
        (part_file,) = files.glob(spark, f"{temp_folder}/rows/*.csv")
        files.rename(spark, part_file, path)


def export_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    hidden: Sequence[str] = (),
) -> str:
    """Publish sorted rows as the next version under ``path`` and return that version's directory.

    Small results are written as one file, large ones as several ordered by file name. ``hidden`` columns are used
    only for sorting.
    """
    spark = df.sparkSession
    version_folder = stored.next_version_folder(spark, path)
    write_csv(sort_report(df, order_by, hidden), version_folder)
    stored.commit(spark, version_folder)
    return version_folder


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the latest directory published by ``export_csv`` under ``path``, falling back to ``<path>.csv``."""
    versions = stored.list_committed_versions(spark, path)
    return versions[-1].folder if versions else f"{path}.csv"
