"""Maintain student status history (SCD Type 2) from the master data change stream."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusmart.operators.aggregates import last_per_key
from campusmart.operators.key_filters import KeyFilter
from campusmart.operators.merges import IS_CURRENT, VALID_FROM, VALID_TO
from campusmart.plans.changes import (
    MASTER_SNAPSHOT_DATE,
    get_logged_states,
    build_state_history,
    build_status_history,
)
from campusmart.schemas import DATE, INT, LONG, TEXT, schema
from campusmart.sources.stored import StoredTable
from campusmart.streaming import feeds

_STATES_SCHEMA = schema(
    id_mhs=LONG, tgl_ekstrak=DATE, id_perubahan=LONG, status_mhs=TEXT
)
_HISTORY_SCHEMA = schema(
    id_mhs=LONG,
    version_no=INT,
    status_mhs=TEXT,
    **{VALID_FROM: DATE, VALID_TO: DATE, IS_CURRENT: INT},
)


@dataclass(frozen=True)
class StudentHistoryFeed:
    """Maintains a table of student versions under ``folder`` that is independent of the order in which changes arrive.

    A late-arriving row can split a version or turn an apparent no-op into a real change. All received states are
    therefore retained, and each batch recomputes the versions of the affected students from them. No rows are
    written for other students.
    """

    spark: SparkSession
    folder: str
    masters_date: date = MASTER_SNAPSHOT_DATE

    def start(
        self, changes_df: DataFrame, students_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. The first run seeds a version for each student in the master table."""
        initial_versions_df = self._versions(
            students_df, self._states.read()
        ).withColumn("revision", F.lit(0))
        self._history.full_refresh(initial_versions_df, label="masters")
        writer = feeds.for_each_batch(
            changes_df, lambda batch_df, label: self.merge(batch_df, students_df, label)
        )
        return feeds.start(writer, self.folder, every)

    def merge(self, changes_df: DataFrame, students_df: DataFrame, label: str) -> None:
        """Merge one batch of change log rows by appending a new revision of the affected students' versions."""
        new_states_df = get_logged_states(changes_df, "mahasiswa", "status_mhs")
        self._states.append_rows(new_states_df, label)
        if not self._states.has_label(label):
            return
        keys_df = new_states_df.select("id_mhs").distinct()
        key_filter = KeyFilter(changes_df, "id_mhs")
        affected_dfs = (
            key_filter.narrow(df).join(keys_df, "id_mhs", "left_semi")
            for df in (students_df, self._states.read())
        )
        revision = F.lit(len(self._states.versions()))
        self._history.append_rows(
            self._versions(*affected_dfs).withColumn("revision", revision), label
        )

    def result(self) -> DataFrame:
        """Return the latest revision of each student's history across all committed batches."""
        latest = F.max("revision").over(Window.partitionBy("id_mhs"))
        return (
            self._history.read()
            .withColumn("latest", latest)
            .filter("revision = latest")
            .select(_HISTORY_SCHEMA.names)
        )

    def compact(self) -> None:
        """Rewrite the history without superseded revisions. Run this periodically, while the query is stopped."""
        self._history.full_refresh(self.result().withColumn("revision", F.lit(0)))

    def _versions(self, students_df: DataFrame, states_df: DataFrame) -> DataFrame:
        deduped_df = last_per_key(
            states_df, ["id_mhs", "tgl_ekstrak"], ["id_perubahan"]
        )
        return build_status_history(
            build_state_history(students_df, deduped_df, self.masters_date)
        )

    @property
    def _states(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.folder}/delivered_states",
            _STATES_SCHEMA,
            sort_by=["id_mhs"],
        )

    @property
    def _history(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.folder}/student_history",
            schema(_HISTORY_SCHEMA, revision=INT),
        )
