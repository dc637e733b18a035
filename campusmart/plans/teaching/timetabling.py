"""Find courses and classes that share students and therefore cannot be scheduled at the same time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from campusmart.operators.itemsets import frequent_itemsets
from campusmart.operators.joins import join_many_to_one, lookup
from campusmart.plans.records import approved
from campusmart.sources.scratch import save

_CLASS_KEYS = ["id_ta", "id_mk", "id_dosen"]
_TIMETABLE_KEYS = ["id_mhs", "id_ta"]
_MAX_ITEMSET_SIZE = 3


def find_frequent_course_sets(enrollments: DataFrame, min_baskets: int) -> DataFrame:
    """Return the course pairs and triples that appear in at least ``min_baskets`` baskets (one per student and term)."""
    itemsets = frequent_itemsets(
        approved(enrollments), _TIMETABLE_KEYS, "id_mk", min_baskets, _MAX_ITEMSET_SIZE
    )
    course_cols = (
        F.get("items", i).alias(f"course_{i + 1}") for i in range(_MAX_ITEMSET_SIZE)
    )
    return itemsets.select(*course_cols, "baskets", "lift")


def find_exam_groups(enrollments: DataFrame) -> DataFrame:
    """Assign each class to an exam group: the connected component of same-term classes linked by shared students.

    Classes and groups are both identified by their minimum enrollment ID.
    """
    class_students = approved(enrollments).select(*_CLASS_KEYS, "id_mhs").distinct()
    classes = save(
        aggregate_by(approved(enrollments), _CLASS_KEYS, node=F.min("id_krs")),
        "classes",
    ).rows
    student_nodes = save(
        join_many_to_one(class_students, classes, _CLASS_KEYS).select(
            *_TIMETABLE_KEYS, "node"
        ),
        "seats",
    ).rows
    components = connected_components(
        build_edges_by_shared_value(student_nodes, "node", _TIMETABLE_KEYS)
    )

    # Count each student in only one of their classes per term, so the counts can be summed without double counting.
    student_counts = aggregate_by(
        aggregate_by(student_nodes, _TIMETABLE_KEYS, node=F.min("node")),
        ["node"],
        students=F.count("*"),
    )
    grouped = classes.join(components, "node", "left").join(
        student_counts, "node", "left"
    )
    grouped = save(
        grouped.withColumn("component", F.coalesce("component", "node")),
        "grouped-classes",
    ).rows
    measures = {
        "group_id": F.min("node"),
        "group_classes": F.count("*"),
        "group_students": F.sum("students"),
    }
    return lookup(
        grouped, aggregate_by(grouped, ["component"], **measures), "component"
    ).select(*_CLASS_KEYS, *measures)
