"""Streaming weekly enrollment counts, with duplicate submissions removed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusmart.functions.academic import APPROVED, CANCELLED
from campusmart.operators.aggregates import aggregate_by
from campusmart.plans.records import with_credits
from campusmart.schemas import DATE, LONG, schema
from campusmart.session import temporary_settings
from campusmart.sources.stored import StoredTable
from campusmart.streaming import feeds

_GROUP_KEY_SCHEMA = schema(week_start=DATE, id_ta=LONG, id_prodi=LONG)
_COUNTS_SCHEMA = schema(
    submissions=LONG, approved=LONG, cancelled=LONG, approved_credits=LONG
)

# The state store has one entry per submission, so use RocksDB to keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_submissions(enrollments: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``id_krs``, emitting each submission in its first batch. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation combines them before
    the shuffle. A submission is new if and only if its earliest and latest batch timestamps are equal.
    """
    submissions = enrollments.drop("id_krs")
    timestamped = submissions.withColumn("batch_time", F.current_timestamp())
    flagged = aggregate_by(
        timestamped,
        submissions.columns,
        is_new=F.min("batch_time") == F.max("batch_time"),
    )
    return flagged.filter("is_new").drop("is_new")


@dataclass(frozen=True)
class WeeklyEnrollmentsFeed:
    """Maintains a table under ``folder`` of submission counts by week, term and the course's program.

    There is no watermark, so late data is never dropped.
    """

    spark: SparkSession
    folder: str

    def start(
        self, enrollments: DataFrame, courses: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        submissions = deduplicate_submissions(enrollments)
        writer = feeds.for_each_batch(
            submissions, lambda batch_df, label: self.add(batch_df, courses, label)
        )
        with temporary_settings(enrollments.sparkSession, _ROCKSDB_STATE_CONFIG):
            return feeds.start(writer.outputMode("update"), self.folder, every)

    def add(self, submissions: DataFrame, courses: DataFrame, label: str) -> None:
        """Merge one micro-batch of new submissions into the stored counts."""
        if self._table.has_label(label):
            # Spark only commits a batch's state once its rows are consumed, so a replayed batch must consume them too.
            submissions.write.format("noop").mode("append").save()
            return
        # Stateful streams run without adaptive skew handling, so aggregate before the join to avoid hot course keys.
        course_counts = aggregate_by(
            submissions.withColumn(
                "week_start", F.date_sub("tanggal_krs", F.weekday("tanggal_krs"))
            ),
            ["week_start", "id_ta", "id_mk"],
            submissions=F.count("*"),
            approved=F.count_if(F.col("status_krs") == APPROVED),
            cancelled=F.count_if(F.col("status_krs") == CANCELLED),
        )
        delta = with_credits(course_counts, courses, "id_prodi").withColumn(
            "approved_credits", F.expr("approved * sks")
        )
        combined = delta.select(self._table.schema.names).unionByName(
            self._table.read()
        )
        sums = {name: F.sum(name) for name in _COUNTS_SCHEMA.names}
        self._table.full_refresh(
            aggregate_by(combined, _GROUP_KEY_SCHEMA.names, **sums), label
        )

    def result(self) -> DataFrame:
        """Return the cumulative counts for all completed batches."""
        return self._table.read()

    @property
    def _table(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.folder}/weekly_enrollments",
            schema(_GROUP_KEY_SCHEMA, _COUNTS_SCHEMA),
        )
