"""Entity resolution: fuzzy matching of misspelled school names and detection of duplicate students."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.functions.text import normalize_text, strip
from campusmart.operators.aggregates import last_per_key, aggregate_by
from campusmart.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from campusmart.operators.joins import join_many_to_one, lookup, find_new_members
from campusmart.operators.similarity import find_fuzzy_matches


def fuzzy_match_schools(students: DataFrame, schools: DataFrame) -> DataFrame:
    """Suggest the closest reference name for each unmatched school name, within a case-insensitive edit distance of 2.

    Ties go to the later reference row. If there is no match, the suggestion, distance and rating are null.
    """
    has_name = F.col("school_name") != ""
    reference = schools.select(
        strip("nama_sekolah").alias("school_name"), "no_baris", "akreditasi"
    ).filter(has_name)
    student_schools = students.select(
        strip("nama_sma_asal").alias("school_name")
    ).filter(has_name)
    unmatched = find_new_members(
        aggregate_by(student_schools, ["school_name"], students=F.count("*")),
        reference.select("school_name").distinct(),
        "school_name",
    ).withColumn("wanted", F.lower("school_name"))

    deduplicated = last_per_key(
        reference.withColumn("listed", F.lower("school_name")), ["listed"], ["no_baris"]
    )
    candidates = join_many_to_one(
        find_fuzzy_matches(unmatched.select("wanted"), deduplicated.select("listed")),
        deduplicated,
        "listed",
    )
    best_matches = last_per_key(
        candidates.withColumn("closeness", -F.col("distance")),
        ["wanted"],
        ["closeness", "no_baris"],
    )
    suggestions = best_matches.select(
        "wanted", F.col("school_name").alias("suggestion"), "distance", "akreditasi"
    )
    return lookup(unmatched, suggestions, "wanted").drop("wanted")


def find_duplicate_students(students: DataFrame) -> DataFrame:
    """Cluster student records that are transitively linked by the same student number or same name and birth date."""
    with_birth_date = students.filter(F.col("tgl_lahir").isNotNull()).withColumn(
        "name", normalize_text("nama_mhs")
    )
    student_number_edges = build_edges_by_shared_value(students, "id_mhs", ["nim"])
    name_dob_edges = build_edges_by_shared_value(
        with_birth_date, "id_mhs", ["name", "tgl_lahir"]
    )
    components = connected_components(student_number_edges.unionByName(name_dob_edges))
    clusters = aggregate_by(
        components, ["component"], cluster_id=F.min("node"), cluster_size=F.count("*")
    )
    return lookup(components, clusters, "component").select(
        F.col("node").alias("id_mhs"), "cluster_id", "cluster_size"
    )
