"""Load the grade fact table incrementally as grades arrive, instead of running a full refresh."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusmart.operators.key_filters import prefilter_by_keys
from campusmart.plans.warehouse.facts import Facts, build_grade_rows
from campusmart.schemas import WAREHOUSE_SCHEMAS
from campusmart.sources.scratch import new_scratch_path
from campusmart.sources.stored import StoredTable
from campusmart.streaming import feeds


def prepare_enrollments(context_df: DataFrame) -> DataFrame:
    """Materialize enrollments with the columns their grades inherit, for use in ``build_batch_grade_facts``."""
    spark = context_df.sparkSession
    table = StoredTable(
        spark,
        new_scratch_path(spark, "enrollment-context"),
        context_df.schema,
        sort_by=["id_krs"],
    )
    table.full_refresh(context_df)
    return table.read()


def build_batch_grade_facts(
    grades_df: DataFrame, enrollments_df: DataFrame
) -> DataFrame:
    """Build fact rows for a batch of grades, pruning the prepared enrollments to roughly those it references."""
    return build_grade_rows(
        grades_df, prefilter_by_keys(enrollments_df, grades_df, "id_krs")
    )


@dataclass(frozen=True)
class GradeFactFeed:
    """Appends each micro-batch to a grade fact table under ``folder``."""

    spark: SparkSession
    folder: str

    @staticmethod
    def prepare(fact_builder: Facts) -> DataFrame:
        """Resolve the enrollments' dimension keys up front, so each batch needs only one join."""
        return prepare_enrollments(fact_builder.enrollment_context())

    def start(
        self, grades_df: DataFrame, enrollments_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query, using the enrollments returned by ``prepare``."""

        def append_batch(batch_df: DataFrame, label: str) -> None:
            facts_df = build_batch_grade_facts(batch_df, enrollments_df)
            self._fact.append_rows(
                facts_df.withColumn("tgl_load", F.localtimestamp()), label
            )

        return feeds.start(
            feeds.for_each_batch(grades_df, append_batch), self.folder, every
        )

    def result(self) -> DataFrame:
        """Return the fact rows from all committed batches. ``tgl_load`` is the batch's processing time."""
        return self._fact.read()

    @property
    def _fact(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.folder}/fact_kelulusan",
            WAREHOUSE_SCHEMAS["fact_kelulusan"],
        )
