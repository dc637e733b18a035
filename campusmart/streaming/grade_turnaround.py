"""Join the grade and enrollment streams to measure grading turnaround time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from campusmart.operators.joins import join_many_to_one, lookup_in_history
from campusmart.operators.key_filters import prefilter_by_keys
from campusmart.schemas import DATE, INT, LONG, schema
from campusmart.sources.scratch import saved_for_block
from campusmart.sources.stored import StoredTable
from campusmart.streaming import feeds

_ENROLLMENTS_SCHEMA = schema(id_krs=LONG, id_mhs=LONG, id_dosen=LONG, tanggal_krs=DATE)
_PENDING_GRADES_SCHEMA = schema(id_nilai=LONG, id_krs=LONG, tgl_input=DATE)
_MATCHES_SCHEMA = schema(
    id_nilai=LONG, id_krs=LONG, id_mhs=LONG, id_dosen=LONG, days_to_grade=INT
)


@dataclass(frozen=True)
class GradeTurnaroundFeed:
    """Maintains a table under ``folder`` of grades entered at most ``max_days`` after their enrollment date.

    Either side can arrive arbitrarily late. A native stream-stream join would keep both streams in state indefinitely
    and could not split a skewed enrollment key. Since each grade has one enrollment, it is enough to store the
    enrollments and only those grades that arrived before their enrollment.
    """

    spark: SparkSession
    folder: str
    max_days: int = 180

    def start(
        self, enrollments_df: DataFrame, grades_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Both streams advance together under a single checkpoint."""
        left_df = enrollments_df.select(_ENROLLMENTS_SCHEMA.names)
        right_df = grades_df.select(_PENDING_GRADES_SCHEMA.names)
        union_df = left_df.unionByName(right_df, allowMissingColumns=True)
        return feeds.start(
            feeds.for_each_batch(union_df, self._match_batch), self.folder, every
        )

    def match(
        self, enrollments_df: DataFrame, grades_df: DataFrame, label: str
    ) -> None:
        """Join a batch's grades to all enrollments, and its enrollments to the pending grades.

        All three tables are append-only and grow by at most the batch plus the pending grades it resolves. Pending
        grades are committed last, so a replay after a failure at any point sees the same input.
        """
        enrollment_table = self._table("enrollments", _ENROLLMENTS_SCHEMA, "id_krs")
        pending_table = self._table(
            "waiting_grades", _PENDING_GRADES_SCHEMA, "id_krs", "id_nilai"
        )
        enrollments_df = enrollments_df.select(_ENROLLMENTS_SCHEMA.names)
        grades_df = grades_df.select(_PENDING_GRADES_SCHEMA.names)
        enrollment_table.append_rows(enrollments_df, label)
        resolved_df = join_many_to_one(
            prefilter_by_keys(pending_table.read(), enrollments_df, "id_krs"),
            enrollments_df,
            "id_krs",
        )
        candidates_df = prefilter_by_keys(enrollment_table.read(), grades_df, "id_krs")
        with saved_for_block(
            lookup_in_history(grades_df, candidates_df, ["id_krs"]), "grade-batch"
        ) as joined:
            days = F.datediff("tgl_input", "tanggal_krs")
            on_time_df = joined.rows.unionByName(resolved_df).filter(
                days.between(0, self.max_days)
            )
            self._table("matches", _MATCHES_SCHEMA).append_rows(
                on_time_df.withColumn("days_to_grade", days), label
            )
            pending_table.append_rows(
                joined.rows.filter(F.isnull("tanggal_krs")), label
            )

    def result(self) -> DataFrame:
        """Return the matched grades from all committed batches."""
        return self._table("matches", _MATCHES_SCHEMA).read()

    def _match_batch(self, batch_df: DataFrame, label: str) -> None:
        is_grade = F.col("id_nilai").isNotNull()
        self.match(batch_df.filter(~is_grade), batch_df.filter(is_grade), label)

    def _table(self, name: str, table_schema: StructType, *sort_by: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", table_schema, sort_by=sort_by
        )
