"""The star schema model: each dimension's SCD type and the storage layout of the tables."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from posixpath import basename
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.functions.academic import (
    DEFAULT_CREDITS,
    ON_TIME_GRADUATION_TERMS,
    UNACCREDITED_SCHOOL,
)
from campusmart.operators.aggregates import aggregate_by, union_all
from campusmart.operators.merges import FIRST_LOAD_DATE, SCDType1, SCDType2
from campusmart.plans.records import WAGE_YEAR
from campusmart.plans.warehouse.bookkeeping import MIN_BUCKETS, get_control_table
from campusmart.schemas import DATE, LONG, WAREHOUSE_SCHEMAS, schema
from campusmart.sources import files
from campusmart.sources.bucketed import BucketedTable
from campusmart.sources.stored import StoredTable, Version

# There is no "unknown" member: a fact row whose dimension lookup fails is assigned to the first real member.
FALLBACK_KEY = 1

DIMENSIONS: dict[str, SCDType1 | SCDType2] = {
    "dim_waktu": SCDType1(
        "id_ta_sumber",
        "sk_waktu",
        ("kode_ta", "tahun_akademik", "semester", "label_semester", "periode_label"),
    ),
    "dim_prodi": SCDType1(
        "id_prodi_sumber", "sk_prodi", ("nama_prodi", "akreditasi_prodi")
    ),
    "dim_demografi_ekonomi": SCDType1(
        "kode_provinsi",
        "sk_demografi",
        ("nama_provinsi", "ump_2026", "kategori_ekonomi", "tgl_update_dw"),
    ),
    "dim_mahasiswa": SCDType2("id_mhs_sumber", "sk_mahasiswa", tracked=("status_mhs",)),
    "dim_dosen": SCDType1("id_dosen_sumber", "sk_dosen"),
    "dim_mata_kuliah": SCDType1(
        "id_mk_sumber", "sk_mk", ("nama_mk", "sks", "semester_ke")
    ),
}

# The source master table for each dimension. Its first column is the natural key.
MASTER_TABLES = {
    "dim_waktu": "tahun_akademik",
    "dim_prodi": "program_studi",
    "dim_demografi_ekonomi": "provinsi",
    "dim_mahasiswa": "mahasiswa",
    "dim_dosen": "dosen",
    "dim_mata_kuliah": "mata_kuliah",
}

# The table name in the change log that feeds each dimension.
CHANGE_LOG_TABLES = MASTER_TABLES | {"dim_demografi_ekonomi": "ump_provinsi"}

# The source transaction table for each fact. Facts are partitioned by term.
FACTS = {
    "fact_pendaftaran": "pendaftaran",
    "fact_krs": "krs",
    "fact_kelulusan": "nilai_mahasiswa",
}
FACT_PARTITION_COLUMN = "sk_waktu"

# The source IDs used for each fact's key lookups. They are stored in the fact files if incremental loads are enabled.
MEMBER_ID_COLUMNS = {
    "fact_pendaftaran": ("id_mhs", "id_ta"),
    "fact_krs": ("id_mhs", "id_mk", "id_ta", "id_dosen"),
    "fact_kelulusan": ("id_mhs", "id_mk", "id_ta", "id_dosen"),
}

# Dimensions that grow with the university. The others are small and stored in a single bucket.
GROWING_DIMENSIONS = ("dim_mahasiswa", "dim_dosen", "dim_mata_kuliah")


@dataclass(frozen=True)
class LoadRules:
    """Business rules for a load: defaults for missing members, and how graduates and provinces are classified."""

    fallback_key: int | None = FALLBACK_KEY
    default_credits: int = DEFAULT_CREDITS
    unlisted_school: str = UNACCREDITED_SCHOOL
    on_time_terms: int = ON_TIME_GRADUATION_TERMS
    wage_year: int = WAGE_YEAR


class CdcCheckpoint(NamedTuple):
    """The last CDC ``run`` applied to the warehouse, if any, and its extract date (``day``)."""

    run: str | None
    day: str


class StarSchema(Protocol):
    """Any object that returns warehouse tables by name, including a plain dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Warehouse:
    """The tables stored in a folder, as of the last published run: ``warehouse["dim_waktu"]``.

    A run writes new table versions, then commits a manifest under ``runs`` that lists the versions of all tables.
    Readers rely only on the manifest, so they never see a partial run. A table that was never loaded reads as empty.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest run, for consistent reads across tables while other runs publish."""
        return Snapshot(self)

    def table(self, name: str) -> StoredTable:
        """Return the storage handle for all versions of a table, including those from unpublished runs."""
        path = f"{self.folder}/{name}"
        if name in FACTS:
            return StoredTable(
                self.spark,
                path,
                WAREHOUSE_SCHEMAS[name],
                FACT_PARTITION_COLUMN,
                compact=True,
            )
        if name not in DIMENSIONS:
            return get_control_table(self.spark, path, name)
        scd = DIMENSIONS[name]
        min_buckets = MIN_BUCKETS if name in GROWING_DIMENSIONS else 1
        table_schema = schema(
            WAREHOUSE_SCHEMAS[name],
            **({FIRST_LOAD_DATE: DATE} if isinstance(scd, SCDType1) else {}),
        )
        return BucketedTable(
            self.spark,
            path,
            table_schema,
            key=scd.key,
            serial=scd.surrogate,
            least_buckets=min_buckets,
        )

    def published(self, name: str) -> DataFrame:
        """Return a table without its internal metadata columns."""
        return self.snapshot().published(name)

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        snapshot = self.snapshot()
        for name in WAREHOUSE_SCHEMAS:
            snapshot.published(name).createOrReplaceTempView(name)

    def control_totals(self) -> DataFrame:
        """Return each table's ``row_count`` and ``key_sum`` (the sum of its surrogate keys) for reconciling loads."""
        snapshot = self.snapshot()

        def get_row_totals(name: str) -> DataFrame:
            key_sum_expr = " + ".join(
                f"coalesce({key}, 0)"
                for key in WAREHOUSE_SCHEMAS[name].names
                if key.startswith("sk_")
            )
            return snapshot[name].selectExpr(
                f"'{name}' AS table_name", "1L AS rows", f"{key_sum_expr} AS keys"
            )

        table_names = self.spark.tvf.explode(F.lit(list(WAREHOUSE_SCHEMAS)))
        zero_totals = table_names.selectExpr(
            "col AS table_name", "0L AS rows", "0L AS keys"
        )
        row_totals = union_all([zero_totals, *map(get_row_totals, WAREHOUSE_SCHEMAS)])
        key_sum = F.sum(F.col("keys").cast("decimal(38,0)"))
        return aggregate_by(
            row_totals, ["table_name"], row_count=F.sum("rows"), key_sum=key_sum
        )


class Snapshot:
    """The tables as of one published run. Also stages the next run: writes are visible only here until ``publish``.

    ``takes_increments`` indicates that the facts and control tables support incremental loads, and ``capture`` is
    the CDC checkpoint that the tables reflect. A run that does not maintain this state must reset both attributes.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        manifest_paths = files.glob(
            warehouse.spark, f"{warehouse.folder}/runs/[0-9]*/run.json"
        )
        manifest = (
            json.loads(files.read_text(warehouse.spark, manifest_paths[-1]))
            if manifest_paths
            else {}
        )
        self.runs: list[str] = manifest.get("runs", [])
        self.takes_increments: bool = manifest.get("takes_increments", False)
        self.capture = (
            CdcCheckpoint(*manifest["capture"]) if manifest.get("capture") else None
        )
        self.has_writes = False
        self._listed = manifest.get("tables", {})

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._listed))

    def __contains__(self, name: str) -> bool:
        return name in self._listed

    def __getitem__(self, name: str) -> DataFrame:
        return replace(self._warehouse.table(name), as_of=self._versions(name)).read()

    def table(self, name: str) -> StoredTable:
        """Return a table as of this snapshot, with all of its stored columns."""
        table = replace(self._warehouse.table(name), as_of=self._versions(name))
        if name in FACTS and self.takes_increments:
            schema_with_ids = schema(
                table.schema, **dict.fromkeys(MEMBER_ID_COLUMNS[name], LONG)
            )
            return replace(
                table, schema=schema_with_ids, sort_by=schema_with_ids.names[:1]
            )
        return table

    def published(self, name: str) -> DataFrame:
        """Return a table without its internal metadata columns."""
        return self[name].select(WAREHOUSE_SCHEMAS[name].names)

    def folders(self, name: str) -> list[str]:
        """Return the Parquet folders that hold a table's rows, for use by external tools."""
        return self.table(name).live_folders()

    def has_written(self, name: str, run_id: str) -> bool:
        """Return whether this run, started from the same snapshot, has already written a version of the table."""
        return self.table(name).has_label(self._label(run_id))

    def write(
        self, name: str, run_id: str, step: Callable[[StoredTable, str], int]
    ) -> int:
        """Run ``step`` to write a labelled table version, or reuse the version that this run already wrote."""
        table = self.table(name)
        label = self._label(run_id)
        row_count = 0 if self.has_written(name, run_id) else step(table, label)
        if (version := table.labelled(label)) and label not in (
            existing.label for existing in self._versions(name)
        ):
            versions = replace(
                table, as_of=[*self._versions(name), version]
            ).needed_versions()
            self._listed[name] = [
                (basename(folder), *rest) for folder, *rest in versions
            ]
            self.has_writes = True
        return row_count

    def forget(self, name: str) -> None:
        """Remove a table from the snapshot so that it reads as empty. Its files are not deleted."""
        self._listed.pop(name, None)

    def publish(self, run_id: str) -> None:
        """Commit all writes atomically. Fails if another run has published since the snapshot was taken."""
        spark = self._warehouse.spark
        folder = self._warehouse.folder
        runs = [*self.runs, run_id]
        metadata = {"takes_increments": self.takes_increments, "capture": self.capture}
        manifest_json = json.dumps(
            {"runs": runs, **metadata, "tables": self._listed}, indent=1
        )
        if not files.write_text_if_absent(
            spark, f"{folder}/runs/{len(runs):08d}/run.json", manifest_json
        ):
            raise RuntimeError(
                f"Another run has changed {folder}; start this one again"
            )

    def _label(self, run_id: str) -> str:
        return f"{run_id}-after-{len(self.runs)}"

    def _versions(self, name: str) -> list[Version]:
        path = f"{self._warehouse.folder}/{name}"
        return [
            Version(f"{path}/{folder}", *rest)
            for folder, *rest in self._listed.get(name, ())
        ]
