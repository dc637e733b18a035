"""Incrementally update the GPA trend KPI from the grade stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusmart.functions.numbers import to_fixed_point, round_quotient
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import lookup_in_history, star_join
from campusmart.operators.key_filters import prefilter_by_keys
from campusmart.plans.kpi.indicators import GPA_TREND, PERIOD_COLUMNS, filter_grades
from campusmart.plans.warehouse.facts import Facts
from campusmart.schemas import INT, LONG, TEXT, schema
from campusmart.sources.scratch import saved_for_block
from campusmart.sources.stored import StoredTable
from campusmart.streaming import feeds
from campusmart.streaming.grade_fact import build_batch_grade_facts, prepare_enrollments

_COUNTED_STUDENTS_SCHEMA = schema(
    tahun_akademik=INT, label_semester=TEXT, periode_label=TEXT, sk_mahasiswa=LONG
)


def _merge_kpi_changes(kpi_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    totals_df = aggregate_by(
        kpi_df.unionByName(changes_df, allowMissingColumns=True),
        PERIOD_COLUMNS,
        **{name: F.sum(name) for name in ("gpa_units", "gpas", "jumlah_mahasiswa")},
        ipk_min=F.min("ipk_min"),
        ipk_max=F.max("ipk_max"),
    )
    return totals_df.withColumn(
        "rata_rata_ipk", round_quotient(F.col("gpa_units"), F.col("gpas"), 3)
    )


@dataclass(frozen=True)
class GpaTrendFeed:
    """Maintains the KPI table under ``folder``, including the exact sums used to compute its averages.

    Sums, minimums and maximums are merged incrementally. For exact distinct counts, a state table tracks the students
    already counted in each term. Earlier grades are never reread.
    """

    spark: SparkSession
    folder: str

    @staticmethod
    def prepare(fact_builder: Facts) -> DataFrame:
        """Enrich enrollments with the student key and term labels up front, so each batch needs only one join."""
        terms_df = fact_builder.star["dim_waktu"].select("sk_waktu", *PERIOD_COLUMNS)
        enriched_df = star_join(
            fact_builder.enrollment_context(["sk_waktu", "sk_mahasiswa"]),
            {"sk_waktu": terms_df},
        )
        return prepare_enrollments(enriched_df)

    def start(
        self, grades_df: DataFrame, enrollments_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query, using the enrollments returned by ``prepare``."""
        writer = feeds.for_each_batch(
            grades_df,
            lambda df, label: self.add(
                build_batch_grade_facts(df, enrollments_df), label
            ),
        )
        return feeds.start(writer, self.folder, every)

    def add(self, facts_df: DataFrame, label: str) -> None:
        """Merge one batch of grade facts, including their term labels, into the KPI.

        The KPI is committed first. If the job stops between the two commits, the replay still sees the batch's
        students as uncounted, skips the KPI write, and adds them to the state table.
        """
        gpa = F.col("ipk_kumulatif")
        per_student_df = aggregate_by(
            filter_grades(facts_df, has_gpa=True),
            _COUNTED_STUDENTS_SCHEMA.names,
            gpa_units=F.sum(to_fixed_point(gpa, 3)),
            gpas=F.count("*"),
            ipk_min=F.min(gpa).cast("double"),
            ipk_max=F.max(gpa).cast("double"),
        )
        counted_df = self._counted.read().withColumn("jumlah_mahasiswa", F.lit(0))
        with saved_for_block(per_student_df, "gpa-batch") as batch:
            candidates_df = prefilter_by_keys(counted_df, batch.rows, "sk_mahasiswa")
            changes_df = lookup_in_history(
                batch.rows, candidates_df, _COUNTED_STUDENTS_SCHEMA.names
            ).fillna({"jumlah_mahasiswa": 1})
            with saved_for_block(changes_df, "gpa-changes") as changes:
                self._kpi.full_refresh(
                    _merge_kpi_changes(self._kpi.read(), changes.rows), label
                )
                self._counted.append_rows(
                    changes.rows.filter(F.col("jumlah_mahasiswa") == 1), label
                )

    def result(self) -> DataFrame:
        """Return the KPI across all committed batches."""
        return self._kpi.read().select(GPA_TREND.columns.names)

    @property
    def _kpi(self) -> StoredTable:
        kpi_schema = schema(GPA_TREND.columns, gpa_units=LONG, gpas=LONG)
        return StoredTable(self.spark, f"{self.folder}/{GPA_TREND.name}", kpi_schema)

    @property
    def _counted(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.folder}/counted_students",
            _COUNTED_STUDENTS_SCHEMA,
            sort_by=["sk_mahasiswa"],
        )
