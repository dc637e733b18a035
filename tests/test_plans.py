"""Test that physical plans scale to large tables: skew handling, shuffles, pushdown and pruning."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators import itemsets
from campusmart.operators.joins import lookup
from campusmart.plans.grades.queries import running_gpa
from campusmart.plans.kpi import queries as kpi
from campusmart.plans.kpi.indicators import KPIS, gpa_trend
from campusmart.plans.records import graded
from campusmart.plans.students import queries as students
from campusmart.plans.teaching import queries as teaching
from campusmart.plans.warehouse.extracts import FullExtract
from campusmart.plans.warehouse.facts import build_grade_rows
from campusmart.plans.warehouse.star_export import denormalize_grades_from_sources
from campusmart.plans.warehouse.unstored import VirtualStar
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import save


@pytest.fixture
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and a low partition skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(cluster_like):
    facts = cluster_like.range(0, 300_000, 1, 16).selectExpr(
        "if(rand(1) < 1 / 3, 0, id) AS k", "rand(2) AS v"
    )
    joined = lookup(facts, facts.groupBy("k").agg(F.avg("v").alias("mean")), "k")
    spreads = joined.groupBy("k").agg(F.max(F.col("v") - F.col("mean")).alias("spread"))
    assert "skew=true" in get_final_plan(spreads.agg(F.sum("spread")))


def test_skewed_enrollment_key_is_spread_across_partitions_without_aqe(cluster_like):
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    base_id = 2**40
    measure_exprs = (
        f"1.0 AS {measure}"
        for measure in ("nilai_angka", "bobot_nilai", "ip_semester", "ipk_kumulatif")
    )
    key_exprs = (
        "id AS id_nilai",
        f"{base_id} + if(id % 3 = 0, 0, nullif(id, 1)) AS id_krs",
    )
    grades = cluster_like.range(900_000).selectExpr(
        *key_exprs, *measure_exprs, "'A' AS nilai_huruf"
    )
    enrollments = cluster_like.range(899_999).selectExpr(
        f"{base_id} + id AS id_krs", "id AS id_mhs"
    )
    for joined in (build_grade_rows(grades, enrollments), graded(grades, enrollments)):
        partition_stats = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count_if(F.col("id_mhs") == 0))
            .collect()
        )
        _, sizes, hot_key_counts = zip(*partition_stats)
        assert (sum(sizes), sum(hot_key_counts)) == (899_998, 300_000)
        assert max(sizes) < 0.15 * sum(sizes)


@pytest.mark.parametrize(
    "query",
    [
        kpi.report_wage_trend_line,
        students.first_eligible_terms,
        students.cohort_retention,
        students.student_headcount_by_month,
        students.grades_as_of_student_version,
        teaching.lecturer_grading_bias,
    ],
)
def test_plan_has_no_cartesian_join_forced_broadcast_or_python_udf(
    cluster_like, awkward_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python",
        get_final_plan(query(cluster_like, awkward_dir)),
    )


def test_running_gpa_sorts_grades_once(cluster_like, sample_dir):
    assert (
        len(
            re.findall(
                r"Sort \[.*id_nilai",
                get_final_plan(running_gpa(cluster_like, sample_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [students.sample_students_per_cohort, teaching.hardest_courses]
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_final_plan(query(spark, awkward_dir))
    )


def test_kpi_scan_pushes_down_filters_and_prunes_columns(warehouse):
    scan = next(
        line
        for line in get_final_plan(gpa_trend(warehouse)).splitlines()
        if re.search("FileScan.*ipk_kum", line)
    )
    assert "PushedFilters: [IsNotNull(ipk_kumulatif)]" in scan
    assert "ReadSchema: struct<sk_mahasiswa:bigint,ipk_kumulatif:decimal(4,3)>" in scan


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the initial plan."""
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
    return shuffles


@pytest.mark.parametrize("indicator", KPIS, ids=lambda indicator: indicator.name)
def test_grades_are_preaggregated_per_enrollment_before_first_shuffle(
    cluster_like, sample_dir, indicator
):
    df = indicator.compute(VirtualStar(FullExtract(Sources(cluster_like, sample_dir))))
    plan_above_grade_scan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("nilai_mahasiswa")[0]
    )
    assert re.search(
        r"Aggregate\(keys=\[id_krs#\d+L\], functions=\[(partial_|\])",
        plan_above_grade_scan.split("Exchange")[-1],
    )
    assert not [
        columns
        for columns in get_shuffled_columns(df)
        if "id_krs" in columns and "sk_" in "".join(columns)
    ]


def test_star_export_shuffles_grades_once_per_join_without_surrogate_keys(
    cluster_like, sample_dir
):
    shuffles = get_shuffled_columns(
        denormalize_grades_from_sources(Sources(cluster_like, sample_dir))
    )
    assert sum("id_nilai_sumber" in columns for columns in shuffles) == 5
    assert not any(name.startswith("sk_") for columns in shuffles for name in columns)


def test_term_filter_prunes_fact_partitions(warehouse):
    plan = get_final_plan(
        warehouse["fact_krs"].filter("sk_waktu = 2").groupBy("sk_prodi").count()
    )
    assert re.search(r"PartitionFilters: \[.*sk_waktu#\d+L = 2", plan)


def test_triple_with_infrequent_pair_is_pruned_without_shuffle(cluster_like):
    values = "VALUES (7, 2L, 1, 2), (7, 2L, 1, 3), (7, 2L, 1, 4), (7, 2L, 2, 3) AS t (basket, tiles, item_1, item_2)"
    pairs = save(cluster_like.sql(values), "pairs")._replace(row_count=100_000)
    triples = itemsets._extend_by_self_join(
        pairs, ["basket"], ["item_1", "item_2", "item_3"]
    )
    assert not any(
        {"item_1", "item_2", "item_3"} <= columns
        for columns in get_shuffled_columns(triples)
    )
    assert [row.item_3 for row in triples.collect()] == [3]
