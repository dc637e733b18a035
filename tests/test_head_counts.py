"""Tests that KPIs compute exact distinct student counts without shuffling one row per student."""

from campusmart.plans.kpi.indicators import gpa_by_wage, gpa_trend, on_time_ratio
from tests.support import measured_work, collect_sorted_tuples

STUDENTS = 6400


def test_distinct_student_counts_are_exact_with_small_shuffle(spark):
    """Each student has grades under two dimension keys with the same labels.

    Half of the student keys are negative, and one is null.
    """
    student_key_expr = f"nullif(id div 2 - {STUDENTS // 2}, 5) AS sk_mahasiswa"
    dim_key_exprs = (
        f"id % 2 AS {key}" for key in ("sk_waktu", "sk_prodi", "sk_demografi")
    )
    measure_exprs = (
        "1 AS lulus_flag",
        "int(id % 8 = 0) AS tepat_waktu_flag",
        "3.125 AS ipk_kumulatif",
        "80.00 AS nilai_angka",
    )
    dim_keys_df = spark.range(0, 2, 1, 1)
    tables = {
        "fact_kelulusan": spark.range(0, 2 * STUDENTS, 1, 2).selectExpr(
            student_key_expr, *dim_key_exprs, *measure_exprs
        ),
        "dim_prodi": dim_keys_df.selectExpr(
            "id AS sk_prodi", "'Kimia' AS nama_prodi", "'S1' AS jenjang"
        ),
        "dim_waktu": dim_keys_df.selectExpr(
            "id AS sk_waktu",
            "1 AS semester",
            "2020 AS tahun_akademik",
            "'a' AS label_semester",
            "'b' AS periode_label",
        ),
        "dim_demografi_ekonomi": dim_keys_df.selectExpr(
            "id AS sk_demografi",
            "'Bali' AS nama_provinsi",
            "'c' AS kategori_ekonomi",
            "3000000L AS ump_terbaru",
        ),
    }
    with measured_work(spark) as metrics:
        assert collect_sorted_tuples(on_time_ratio(tables)) == [
            ("Kimia", "S1", 2020, STUDENTS, STUDENTS // 4, 25.0)
        ]
        for kpi in (gpa_trend, gpa_by_wage):
            assert collect_sorted_tuples(
                kpi(tables), "rata_rata_ipk", "jumlah_mahasiswa"
            ) == [(3.125, STUDENTS - 1)]
    assert metrics["shuffled"] < STUDENTS / 2
