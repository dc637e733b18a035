"""Master record history, built from the master tables and the change log of later extracts.

Each change log row holds a record's full new state. Rows may be duplicated or arrive late, and an extract may contain
several rows for one key. ``get_logged_states`` deduplicates to at most one row per key and day, so window partitions
stay small however often a record was delivered.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from campusmart.operators.aggregates import last_per_key
from campusmart.operators.joins import find_new_members
from campusmart.operators.merges import build_validity_columns
from campusmart.schemas import MASTER_KEYS, member_schema

# Job defaults: the date the master tables were extracted, and the first day after the last transaction.
MASTER_SNAPSHOT_DATE = date(2026, 1, 1)
CLOSING_DATE = date(2026, 8, 1)

ARRIVAL_ORDER = ("tgl_ekstrak", "id_perubahan")
STATE_ORDER = ("is_logged", "tgl_ekstrak")


def filter_change_log(changes: DataFrame, table: str) -> DataFrame:
    """Return the change log rows for one master table, excluding those with a null key."""
    table_changes = changes.filter(
        (F.col("nama_tabel") == table) & F.col(MASTER_KEYS[table]).isNotNull()
    )
    return table_changes.select(*ARRIVAL_ORDER, *member_schema(table).names)


def get_logged_states(changes: DataFrame, table: str, *columns: str) -> DataFrame:
    """Return the latest row per key and extract date, with the given ``columns`` (all columns by default)."""
    key = MASTER_KEYS[table]
    table_changes = filter_change_log(changes, table)
    projected = (
        table_changes.select(key, *ARRIVAL_ORDER, *columns)
        if columns
        else table_changes
    )
    return last_per_key(projected, [key, "tgl_ekstrak"], ["id_perubahan"])


def get_latest_logged_states(changes: DataFrame, table: str) -> DataFrame:
    """Return the latest state of each record in the change log."""
    return last_per_key(
        filter_change_log(changes, table), [MASTER_KEYS[table]], ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def apply_change_log(master: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Return the master table with the latest logged state of each record upserted."""
    unchanged = find_new_members(
        master,
        filter_change_log(changes, table).select(MASTER_KEYS[table]).distinct(),
        MASTER_KEYS[table],
    )
    return unchanged.unionByName(
        get_latest_logged_states(changes, table), allowMissingColumns=True
    )


def build_state_history(
    master: DataFrame,
    logged_states: DataFrame,
    snapshot_date: date = MASTER_SNAPSHOT_DATE,
) -> DataFrame:
    """Union the master rows, dated ``snapshot_date``, with the logged states. ``STATE_ORDER`` gives their sequence."""
    updates = logged_states.drop("id_perubahan").withColumn("is_logged", F.lit(True))
    snapshot = master.withColumns(
        {"tgl_ekstrak": F.lit(snapshot_date), "is_logged": F.lit(False)}
    )
    return snapshot.select(updates.columns).unionByName(updates)


def state_history_window(key: str) -> WindowSpec:
    """Return a window over each record's states, oldest first."""
    return Window.partitionBy(key).orderBy(*STATE_ORDER)


def with_previous_status(student_states: DataFrame) -> DataFrame:
    """Add ``old_status`` and flags for a student's first state (``is_first``) and the start of a version (``opens``)."""
    window = state_history_window("id_mhs")
    with_previous = student_states.withColumns(
        {
            "old_status": F.lag("status_mhs").over(window),
            "is_first": F.row_number().over(window) == 1,
        }
    )
    return with_previous.withColumn(
        "opens",
        F.col("is_first") | ~F.col("status_mhs").eqNullSafe(F.col("old_status")),
    )


def build_status_history(student_states: DataFrame) -> DataFrame:
    """Build each student's SCD Type 2 history: one numbered version for the first state and one per status change."""
    window = state_history_window("id_mhs")
    validity_columns = build_validity_columns(
        F.col("tgl_ekstrak"), F.lead("tgl_ekstrak").over(window)
    )
    version_starts = with_previous_status(student_states).filter("opens")
    versions = version_starts.withColumns(
        {"version_no": F.row_number().over(window), **validity_columns}
    )
    return versions.select("id_mhs", "version_no", "status_mhs", *validity_columns)
