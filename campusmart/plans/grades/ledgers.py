"""Incrementally loaded grade and enrolment tables that write only what each batch changes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmart.operators.joins import find_new_members
from campusmart.operators.key_filters import prefilter_by_keys
from campusmart.operators.merges import (
    assign_surrogate_keys,
    get_max_surrogate_key,
    insert_or_ignore,
)
from campusmart.plans.records import ENTRY_ORDER, join_final_grades
from campusmart.schemas import INT, LONG, SOURCE_SCHEMAS, schema
from campusmart.sources.scratch import save
from campusmart.sources.stored import StoredTable

REQUIRED_GRADE_COLUMNS = ("nilai_angka", "bobot_nilai")

_GRADE_SCHEMA = SOURCE_SCHEMAS["nilai_mahasiswa"]
_GRADE_VALUE_COLUMNS = [
    name for name in _GRADE_SCHEMA.names if name not in ("id_krs", *ENTRY_ORDER)
]


class FirstGradesTable:
    """Append-only table of the first complete grade for each enrolment."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, schema(_GRADE_SCHEMA, batch_no=INT))

    def offer(self, grades: DataFrame, batch_no: int) -> int:
        """Insert the lowest-id grade with non-null score and points per new enrolment. Return the inserted row count."""
        new_grades = insert_or_ignore(
            self.table.read(), grades, "id_krs", REQUIRED_GRADE_COLUMNS, ["id_nilai"]
        )
        return self.table.append_rows(
            new_grades.withColumn("batch_no", F.lit(batch_no))
        )


class FinalGradesTable:
    """Table of the latest grade for each enrolment, partitioned by term."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, schema(_GRADE_SCHEMA, id_ta=LONG), partition_by="id_ta"
        )

    def load(self, grades: DataFrame, enrollments: DataFrame) -> int:
        """Overwrite the table with the final grades in ``grades`` and return the row count."""
        return self.table.full_refresh(
            _get_final_grades_with_term(grades, enrollments).hint("rebalance", "id_ta")
        )

    def merge(self, grades: DataFrame, enrollments: DataFrame) -> DataFrame:
        """Upsert grades that are an enrolment's first or newer than its stored one, and return them with ``is_new``.

        Only the term partitions of the incoming grades are read, and only those that change are rewritten. The merge
        is idempotent: rerunning it with the same grades writes nothing.
        """
        incoming = save(
            _get_final_grades_with_term(grades, enrollments),
            "offered-grades",
            terms=F.collect_set("id_ta"),
        )
        entry_order = F.struct(*ENTRY_ORDER)
        existing = self._terms(incoming.totals["terms"]).select(
            "id_krs", entry_order.alias("stored")
        )
        joined = incoming.rows.join(existing, "id_krs", "left").withColumn(
            "is_new", F.isnull("stored")
        )
        new_or_updated = joined.filter(
            F.col("is_new") | (entry_order > F.col("stored"))
        ).drop("stored")

        upserts = save(new_or_updated, "later-grades", terms=F.collect_set("id_ta"))
        if upserts.row_count:
            unchanged = find_new_members(
                self._terms(upserts.totals["terms"]), upserts.rows, "id_krs"
            )
            self.table.replace_partitions(
                unchanged.unionByName(upserts.rows.drop("is_new")).hint(
                    "rebalance", "id_ta"
                )
            )
        return upserts.rows

    def _terms(self, term_ids: Collection[int]) -> DataFrame:
        return self.table.read().filter(F.col("id_ta").isin(list(term_ids)))


def _get_final_grades_with_term(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    return join_final_grades(
        grades, enrollments.select("id_krs", "id_ta"), *_GRADE_VALUE_COLUMNS
    )


class EnrollmentKeysTable:
    """Table mapping each enrolment to a gap-free surrogate key that is stable across loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, schema(id_krs=LONG, sk_krs=LONG, load_no=INT)
        )

    def register(self, enrollments: DataFrame, load_no: int) -> int:
        """Assign the next surrogate keys to new enrolments in ascending id order. Return the inserted row count."""
        existing = self.table.read()
        new_ids = enrollments.select("id_krs")
        row_count = None
        if self.table.versions():
            # Force a sort-merge join: stored keys compress so well that Spark would broadcast millions of them.
            candidate_keys = prefilter_by_keys(existing, new_ids, "id_krs").hint(
                "merge"
            )
            new_ids, row_count, _ = save(
                find_new_members(new_ids, candidate_keys, "id_krs"),
                "unkeyed-enrollments",
            )
        new_keys = assign_surrogate_keys(
            new_ids,
            get_max_surrogate_key(existing, "sk_krs"),
            "sk_krs",
            ["id_krs"],
            row_count,
        )
        return self.table.append_rows(new_keys.withColumn("load_no", F.lit(load_no)))
