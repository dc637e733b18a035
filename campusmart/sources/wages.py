"""Read minimum-wage CSV releases with schema drift: columns are added, dropped and reordered between years."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_by
from campusmart.schemas import INT, LONG, TEXT, schema
from campusmart.sources.csv_files import CsvFiles
from campusmart.sources.scratch import save
from campusmart.sources.stored import StoredTable

WAGE_HISTORY_SCHEMA = schema(
    kode_provinsi=TEXT, wage_year=INT, release_no=INT, wage=LONG, first_wage=LONG
)
LINE_ORDER = ["release_no", "place"]

_WAGE_HEADER_PATTERN = re.compile("ump_([0-9]{4})")


def read_wage_releases(spark: SparkSession, path: str) -> tuple[DataFrame, list[int]]:
    """Read a release file or folder and return its rows and all years found in the headers.

    Each row has ``release_no`` (zero-based file index, in natural sort order), ``place`` (position in the file),
    ``kode_provinsi``, ``nama_provinsi`` and a ``wages`` map by year. A file without ``kode_provinsi`` raises an error.
    """
    releases = CsvFiles(spark, path)
    years_by_file = [
        [int(m[1]) for m in map(_WAGE_HEADER_PATTERN.fullmatch, h) if m]
        for h in releases.headings.values()
    ]
    years = sorted({y for ys in years_by_file for y in ys})
    sorted_files = sorted(releases.headings, key=_natural_sort_key)
    csv_schema = schema(
        kode_provinsi=INT,
        nama_provinsi=TEXT,
        **{f"ump_{year:04d}": LONG for year in years},
    )
    wages = F.create_map(
        *(
            expr
            for year in years
            for expr in (F.lit(year), F.col(f"row.ump_{year:04d}"))
        )
    )
    file_years = F.get(F.lit(years_by_file).cast("array<array<int>>"), "file_no")
    releases_df = releases.read(csv_schema, optional=csv_schema.names[1:]).select(
        F.get(
            F.lit([sorted_files.index(file) for file in releases.headings]), "file_no"
        ).alias("release_no"),
        "place",
        "row.kode_provinsi",
        "row.nama_provinsi",
        F.map_filter(
            wages.cast("map<int, long>"),
            lambda year, _: F.array_contains(file_years, year),
        ).alias("wages"),
    )
    return save(releases_df, "wage-lines").rows, years


def read_wages_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read releases with one ``ump_<year>`` column per year, forward-filling years that are missing from a file."""
    releases_df, years = read_wage_releases(spark, path)
    window = Window.partitionBy("kode_provinsi").orderBy(*LINE_ORDER)
    wage_maps = {
        year: F.when(F.map_contains_key("wages", year), F.col("wages"))
        for year in years
    }
    wage_cols = {
        f"ump_{year}": F.last(expr, ignorenulls=True).over(window)[year]
        for year, expr in wage_maps.items()
    }
    return releases_df.withColumns(wage_cols).drop("wages")


def store_wage_history(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Write and return the latest wage, its release number and the first published wage per province and year.

    Rows without a province code are dropped, and duplicates within a file keep the last row. Empty wages are null.
    """
    releases_df = read_wage_releases(spark, path)[0].dropna(subset="kode_provinsi")
    deduped_df = aggregate_by(
        releases_df, ["kode_provinsi", "release_no"], wages=F.max_by("wages", "place")
    )
    history_df = aggregate_by(
        deduped_df.select(
            "kode_provinsi", "release_no", F.explode("wages").alias("wage_year", "wage")
        ),
        ["kode_provinsi", "wage_year"],
        release_no=F.max("release_no"),
        wage=F.max_by("wage", "release_no"),
        first_wage=F.min_by("wage", "release_no"),
    )
    table = StoredTable(spark, folder, WAGE_HISTORY_SCHEMA)
    table.full_refresh(history_df, allow_empty=True)
    return table.read()


def _natural_sort_key(name: str) -> list:
    return [
        int(part) if index % 2 else part
        for index, part in enumerate(re.split("([0-9]+)", name))
    ]
