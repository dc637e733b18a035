"""Build the three fact tables: admissions, enrolments and grades.

Surrogate keys come from the current dimension rows. Credits, status and home province come from the source, which
may be newer than the dimensions. All attributes of a member type are combined into one lookup table first, so a
transaction table is joined at most once on each of its four IDs.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmart.functions.academic import on_time_flag, pass_flag
from campusmart.functions.numbers import nan_to_null, zero_to_null
from campusmart.functions.text import to_flag
from campusmart.operators.aggregates import Folds, aggregate_columns
from campusmart.operators.joins import (
    join_many_to_one,
    compute_join_ranges,
    join_transactions,
    lookup,
    lookup_all,
    lookup_chain,
)
from campusmart.operators.merges import get_current_rows
from campusmart.operators.ordering import KeyRanges
from campusmart.operators.projections import (
    conform_to_schema,
    fill_defaults,
    add_load_metadata,
)
from campusmart.plans.records import count_enrolled_terms
from campusmart.plans.warehouse.extracts import Extract
from campusmart.plans.warehouse.model import (
    DIMENSIONS,
    FACT_PARTITION_COLUMN,
    MEMBER_ID_COLUMNS,
    LoadRules,
    StarSchema,
)
from campusmart.schemas import LONG, POINTS, WAREHOUSE_SCHEMAS, schema
from campusmart.session import fits_broadcast, run_concurrently, get_shuffle_partitions
from campusmart.sources.scratch import save

# Columns that each fact looks up from an enrolment's term, student, course and lecturer.
ENROLLMENT_CONTEXT_COLUMNS = (
    "sk_waktu",
    "sk_mahasiswa",
    "sk_mk",
    "sk_dosen",
    "sk_prodi",
    "sks_mk",
)
GRADE_CONTEXT_COLUMNS = (
    *ENROLLMENT_CONTEXT_COLUMNS,
    "sk_demografi",
    "tepat_waktu_flag",
)

# A transform that filters grades and adds the measure columns to aggregate.
type Measured = Callable[[DataFrame], DataFrame]


def get_current_keys(
    star: StarSchema, dimension: str, source_id: str, *extra_columns: str
) -> DataFrame:
    """Return each member's natural key, aliased as ``source_id``, its current surrogate key and any extra columns."""
    scd = DIMENSIONS[dimension]
    return get_current_rows(star[dimension]).select(
        F.col(scd.key).alias(source_id), scd.surrogate, *extra_columns
    )


def read_affected_partitions(
    fact: DataFrame, changes: DataFrame, *columns: str
) -> tuple[list[int | None], DataFrame]:
    """Return the distinct term keys in the given columns of ``changes``, and the fact rows in those partitions."""
    terms = [
        term
        for (term,) in changes.select(F.explode(F.array(*columns))).distinct().collect()
    ]
    return terms, fact.filter(
        F.col(FACT_PARTITION_COLUMN).isin(terms)
        | (F.isnull(FACT_PARTITION_COLUMN) & F.lit(None in terms))
    )


def build_grade_rows(
    grades: DataFrame,
    enrollments: DataFrame,
    ranges: KeyRanges | None = None,
    in_parcels: bool = False,
) -> DataFrame:
    """Clean the grades, add the pass flag and join them to ``enrollments``, dropping unmatched grades."""
    cleaned = clean_grade_rows(grades)
    joined = join_transactions(
        cleaned, enrollments, "id_krs", "id_nilai_sumber", ranges, in_parcels=in_parcels
    )
    return joined.drop("id_krs")


def clean_grade_rows(grades: DataFrame) -> DataFrame:
    """Normalize the marks and derive the pass flag for the grade fact, keeping ``id_krs`` as the join key."""
    points = F.coalesce(nan_to_null(F.col("bobot_nilai")), F.lit(0)).cast(POINTS)
    return grades.select(
        F.col("id_nilai").alias("id_nilai_sumber"),
        "id_krs",
        *(
            zero_to_null(F.col(column)).alias(column)
            for column in ("nilai_angka", "ip_semester", "ipk_kumulatif")
        ),
        F.rtrim("nilai_huruf").alias("nilai_huruf"),
        points.alias("bobot_nilai"),
        pass_flag(F.col("bobot_nilai")).alias("lulus_flag"),
    )


@dataclass(frozen=True)
class Facts:
    """Builds fact tables from an extract's transactions, looking up surrogate keys in the dimensions of ``star``.

    ``only`` restricts transaction tables, and therefore the facts, to a subset of rows. ``traced`` also keeps the
    source IDs used for the key lookups. Set ``in_parcels`` for large facts that are written in full: it shuffles
    far less data, but prevents Spark from pushing down filters and pruning columns for later steps.
    """

    extract: Extract
    star: StarSchema
    rules: LoadRules = LoadRules()
    only: Mapping[str, DataFrame] = field(default_factory=dict)
    saved_enrollments: DataFrame | None = None
    traced: bool = False
    in_parcels: bool = False

    def with_saved_enrollments(self) -> Self:
        """Materialize the enrolments with their surrogate keys, so the enrolment and grade facts share the lookups."""
        keyed = self._keyed_enrollments(GRADE_CONTEXT_COLUMNS).select(
            "id_krs", "status_krs", *self._grade_context
        )
        return replace(
            self, saved_enrollments=save(keyed, "keyed-enrollments", compact=True).rows
        )

    def table(self, name: str, run_time: datetime) -> DataFrame:
        """Build a complete fact table by name."""
        builders = {
            "fact_pendaftaran": self.fact_admission,
            "fact_krs": self.fact_enrollment,
            "fact_kelulusan": self.fact_grade,
        }
        return builders[name](run_time)

    def fact_admission(self, run_time: datetime) -> DataFrame:
        """Build one row per application of a known student, attributed to the student's own programme."""
        applications = join_many_to_one(
            self._transactions("pendaftaran"), self.applicants(), "id_mhs"
        )
        keyed = lookup(applications, self._terms(), "id_ta", self._defaults("sk_waktu"))
        flagged = keyed.withColumn("status_diterima", to_flag(F.col("status_diterima")))
        with_metadata = add_load_metadata(
            flagged, "tgl_load", run_time, jumlah_pendaftar=1
        )
        return conform_to_schema(
            with_metadata,
            self._columns("fact_pendaftaran"),
            {"id_pendaftaran": "id_pendaftaran_sumber"},
        )

    def fact_enrollment(self, run_time: datetime) -> DataFrame:
        """Build one row per enrolment, regardless of status, attributed to the course's programme."""
        with_metadata = add_load_metadata(
            self._keyed_enrollments(ENROLLMENT_CONTEXT_COLUMNS),
            "tgl_load",
            run_time,
            jumlah_krs=1,
        )
        return conform_to_schema(
            with_metadata,
            self._columns("fact_krs"),
            {"id_krs": "id_krs_sumber", "sks_mk": "sks_diambil"},
        )

    def fact_grade(self, run_time: datetime) -> DataFrame:
        """Build one row per grade of a known enrolment. GPAs come from the registrar and are not recomputed."""
        with_metadata = add_load_metadata(
            self.grades(self._grade_context), "tgl_load", run_time
        )
        return conform_to_schema(with_metadata, self._columns("fact_kelulusan"))

    def grades(
        self, context_columns: Collection[str] = GRADE_CONTEXT_COLUMNS
    ) -> DataFrame:
        """Return the grade fact rows with only the requested context columns, skipping the joins for the others."""
        grades = self._transactions("nilai_mahasiswa")
        return build_grade_rows(
            grades,
            self.enrollment_context(context_columns),
            self._ranges(),
            self.in_parcels,
        )

    def enrollment_context(
        self, context_columns: Collection[str] = GRADE_CONTEXT_COLUMNS
    ) -> DataFrame:
        """Return each ``id_krs`` with the context columns that its grades inherit."""
        return self._keyed_enrollments(context_columns).select(
            "id_krs", *context_columns
        )

    def grade_totals(
        self, grain: Sequence[str], add_measures: Measured, aggregations: Folds
    ) -> DataFrame:
        """Return partial aggregates of the grade fact that roll up to its totals by the keys in ``grain``.

        Grades are pre-aggregated per enrolment before the first join to avoid skew from hot keys, and aggregated
        again as soon as the course lookup has added the programme.
        """
        per_enrollment = aggregate_columns(
            add_measures(clean_grade_rows(self._transactions("nilai_mahasiswa"))),
            ["id_krs"],
            aggregations,
        )
        enrollments = self._transactions("krs")
        if not fits_broadcast(enrollments):
            # Spark would otherwise coalesce these partitions by compressed size, which is far below their size in memory.
            enrollments = enrollments.repartition(
                get_shuffle_partitions(enrollments.sparkSession), "id_krs"
            )
        rows = join_transactions(per_enrollment, enrollments, "id_krs")
        lookups = self.members(grain)
        if "id_mk" in lookups:
            rows = self._with_member(rows, "id_mk", lookups.pop("id_mk"))
        rows = aggregate_columns(
            rows,
            [*lookups, *(key for key in grain if key in rows.columns)],
            aggregations,
        )
        for join_key, lookup_df in lookups.items():
            rows = self._with_member(rows, join_key, lookup_df)
        return rows.select(*grain, *aggregations)

    def applicants(self) -> DataFrame:
        """Return each known ``id_mhs`` with the surrogate keys for that student's applications."""
        lookups = [
            (get_current_keys(self.star, "dim_mahasiswa", "id_mhs"), "id_mhs"),
            (get_current_keys(self.star, "dim_prodi", "id_prodi"), "id_prodi"),
            (
                get_current_keys(
                    self.star, "dim_demografi_ekonomi", "kode_provinsi_asal"
                ),
                "kode_provinsi_asal",
            ),
        ]
        key_defaults = self._defaults("sk_mahasiswa", "sk_prodi", "sk_demografi")
        return lookup_chain(
            self.extract.latest("mahasiswa"), lookups, key_defaults
        ).select("id_mhs", *key_defaults)

    def members(
        self, context_columns: Collection[str] = GRADE_CONTEXT_COLUMNS
    ) -> dict[str, DataFrame]:
        """Return the lookup tables that provide ``context_columns``, one per enrolment join key."""
        builders_by_key: dict[str, dict[tuple[str, ...], Callable[[], DataFrame]]] = {
            "id_ta": {("sk_waktu",): self._terms},
            "id_dosen": {("sk_dosen",): self._lecturers},
            "id_mk": {("sk_mk", "sk_prodi"): self._courses, ("sks_mk",): self._credits},
            "id_mhs": {
                ("sk_mahasiswa",): self._students,
                ("sk_demografi",): self._home_regions,
                ("tepat_waktu_flag",): self._on_time_graduates,
            },
        }
        lookups = {}
        for join_key, builders in builders_by_key.items():
            required_dfs = [
                build()
                for columns, build in builders.items()
                if not set(columns).isdisjoint(context_columns)
            ]
            if required_dfs:
                lookups[join_key] = reduce(
                    lambda left, right: left.join(right, join_key, "full"), required_dfs
                )
        return lookups

    @property
    def _grade_context(self) -> tuple[str, ...]:
        return GRADE_CONTEXT_COLUMNS + (
            MEMBER_ID_COLUMNS["fact_kelulusan"] if self.traced else ()
        )

    def _columns(self, name: str) -> StructType:
        return schema(
            WAREHOUSE_SCHEMAS[name],
            **dict.fromkeys(MEMBER_ID_COLUMNS[name] if self.traced else (), LONG),
        )

    def _transactions(self, table: str) -> DataFrame:
        return self.only[table] if table in self.only else self.extract.sources[table]

    def _ranges(self) -> KeyRanges:
        return compute_join_ranges(
            "id_krs", self._transactions("nilai_mahasiswa"), self._transactions("krs")
        )

    def _keyed_enrollments(self, context_columns: Collection[str]) -> DataFrame:
        if self.saved_enrollments is not None:
            return self.saved_enrollments
        enrollments = self._transactions("krs")
        lookups = self.members(context_columns)
        if self.in_parcels:
            materialized = run_concurrently(
                enrollments.sparkSession,
                lambda key: save(lookups[key], "member-keys").rows,
                lookups,
            )
            keyed = lookup_all(
                enrollments.select(
                    "id_krs", "status_krs", *MEMBER_ID_COLUMNS["fact_krs"]
                ),
                materialized,
                "id_krs",
            )
            return fill_defaults(
                keyed, self._defaults(*keyed.drop(*enrollments.columns).columns)
            )
        for join_key, lookup_df in lookups.items():
            enrollments = self._with_member(enrollments, join_key, lookup_df)
        return enrollments

    def _with_member(
        self, df: DataFrame, join_key: str, lookup_df: DataFrame
    ) -> DataFrame:
        return lookup(
            df, lookup_df, join_key, self._defaults(*lookup_df.drop(join_key).columns)
        )

    def _defaults(self, *columns: str) -> dict[str, int | None]:
        measure_defaults = {"sks_mk": self.rules.default_credits, "tepat_waktu_flag": 0}
        return {
            column: measure_defaults.get(column, self.rules.fallback_key)
            for column in columns
        }

    def _terms(self) -> DataFrame:
        return get_current_keys(self.star, "dim_waktu", "id_ta")

    def _lecturers(self) -> DataFrame:
        return get_current_keys(self.star, "dim_dosen", "id_dosen")

    def _courses(self) -> DataFrame:
        return get_current_keys(self.star, "dim_mata_kuliah", "id_mk", "sk_prodi")

    def _credits(self) -> DataFrame:
        return self.extract.latest("mata_kuliah").select(
            "id_mk", F.col("sks").alias("sks_mk")
        )

    def _students(self) -> DataFrame:
        return get_current_keys(self.star, "dim_mahasiswa", "id_mhs")

    def _home_regions(self) -> DataFrame:
        regions = get_current_keys(
            self.star, "dim_demografi_ekonomi", "kode_provinsi_asal"
        )
        return lookup(
            self.extract.latest("mahasiswa"), regions, "kode_provinsi_asal"
        ).select("id_mhs", "sk_demografi")

    def _on_time_graduates(self) -> DataFrame:
        """Compute the on-time graduation flag per student, so it applies to all of a graduate's years of study."""
        students = self.extract.latest("mahasiswa").join(
            count_enrolled_terms(self.extract.sources["krs"]), "id_mhs"
        )
        flag = on_time_flag(
            F.col("terms"), F.col("status_mhs"), self.rules.on_time_terms
        )
        return students.select("id_mhs", flag.alias("tepat_waktu_flag"))
