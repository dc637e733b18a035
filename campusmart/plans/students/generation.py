"""Generate deterministic synthetic enrollments and grades from real master tables, to load a warehouse without real grades.

Every random value is a hash of the seed and IDs, so the output does not depend on row order or partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.functions.academic import (
    APPROVED,
    GRADE_SCALE,
    LAST_REGISTRATION_DAY,
    MAX_SCORE,
    term_date,
)
from campusmart.functions.draws import sample_distinct_ints, weighted_choice, random_int
from campusmart.functions.numbers import to_fixed_point, round_quotient
from campusmart.functions.text import map_labels
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import join_many_to_one, lookup
from campusmart.operators.ordering import assign_row_numbers
from campusmart.plans.records import TERM_ORDER
from campusmart.plans.students.registry import (
    RECENT_ENTRY_YEAR,
    get_first_eligible_terms,
)
from campusmart.schemas import GPA, POINTS, SCORE, SOURCE_SCHEMAS
from campusmart.session import run_concurrently
from campusmart.sources.catalog import Sources
from campusmart.sources.scratch import save
from campusmart.sources.stored import StoredTable

# (min, max) terms of study: by status (exact match), for recent entrants who are still active, and for everyone else.
TERM_RANGE_BY_STATUS = {"Lulus": (7, 9), "DO": (1, 4)}
RECENT_ACTIVE_TERM_RANGE = (2, 4)
DEFAULT_TERM_RANGE = (4, 6)
COURSES_PER_TERM = (5, 7)

# Fallback pool sizes. A program with no courses or lecturers of its own samples from those with the lowest IDs.
FALLBACK_COURSE_COUNT = 15
FALLBACK_LECTURER_COUNT = 5

# Letter grade distribution in percent, highest grade first, keyed by the student's self-reported school rating.
LETTER_PERCENTAGES = {
    "A": (20, 18, 18, 16, 10, 7, 5, 4, 2),
    "B": (15, 15, 18, 18, 12, 8, 7, 5, 2),
}
DEFAULT_LETTER_PERCENTAGES = (8, 10, 14, 18, 16, 12, 10, 8, 4)

_MAX_TERMS = max(
    max_terms
    for _, max_terms in (
        *TERM_RANGE_BY_STATUS.values(),
        RECENT_ACTIVE_TERM_RANGE,
        DEFAULT_TERM_RANGE,
    )
)


def write_study_records(
    sources: Sources, seed: int, run_date: date, output_dir: str
) -> dict[str, int]:
    """Write ``krs`` and ``nilai_mahasiswa``, with one grade per enrollment, and return their row counts."""
    records = study_records(sources, seed).withColumns(
        {"id_nilai": F.col("id_krs"), "tgl_input": F.lit(run_date)}
    )
    materialized = save(records, "study-records").rows

    def write_table(name: str) -> int:
        return StoredTable(
            sources.spark, f"{output_dir}/{name}", SOURCE_SCHEMAS[name]
        ).full_refresh(materialized, allow_empty=True)

    return run_concurrently(sources.spark, write_table, ["krs", "nilai_mahasiswa"])


def study_records(sources: Sources, seed: int) -> DataFrame:
    """Generate one row per student, term and course, with both enrollment and grade columns."""
    courses = _build_sampling_pools(
        sources["mata_kuliah"].select("id_mk", "id_prodi", "sks"),
        FALLBACK_COURSE_COUNT,
        "course_no",
    )
    lecturers = _build_sampling_pools(
        sources["dosen"].select("id_dosen", "id_prodi"),
        FALLBACK_LECTURER_COUNT,
        "lecturer_no",
    )
    students = assign_row_numbers(sources["mahasiswa"], ["id_mhs"], "student_no")
    students = _with_pool_range(
        _with_pool_range(students, courses, "course_no", "courses"),
        lecturers,
        "lecturer_no",
        "lecturers",
    )

    extra_cols = (
        "student_no",
        "akreditasi_sma_asal",
        "courses",
        "lecturers",
        "tahun_mulai",
        "semester",
    )
    student_terms = get_first_eligible_terms(
        students, sources["tahun_akademik"], _draw_term_count(seed), *extra_cols
    )
    term_key = F.struct("id_mhs", "id_ta")
    course_pool = F.col("courses")
    offsets = sample_distinct_ints(
        term_key,
        random_int(term_key, *COURSES_PER_TERM, seed, "load"),
        course_pool["size"],
        seed,
        "course",
    )
    student_courses = student_terms.select(
        "*",
        F.posexplode(
            F.transform(offsets, lambda offset: course_pool["first"] + offset)
        ),
    )
    student_courses = join_many_to_one(
        student_courses.withColumnRenamed("col", "course_no"),
        courses.drop("id_prodi"),
        "course_no",
    )

    record_key = F.struct("id_mhs", "id_ta", "id_mk")
    lecturer_pool = F.col("lecturers")
    student_term_index = (F.col("student_no") - 1) * _MAX_TERMS + F.col("term_no") - 1
    registration_day = random_int(
        record_key, 1, LAST_REGISTRATION_DAY, seed, "day"
    ).cast("int")
    enrollments = student_courses.withColumns(
        {
            "id_krs": student_term_index * COURSES_PER_TERM[1] + F.col("pos") + 1,
            "lecturer_no": lecturer_pool["first"]
            + random_int(record_key, 0, lecturer_pool["size"] - 1, seed, "lecturer"),
            "tanggal_krs": term_date(
                F.col("tahun_mulai"), F.col("semester"), registration_day
            ),
            "status_krs": F.lit(APPROVED),
        }
    )
    return _with_gpas(
        _with_random_grades(
            lookup(enrollments, lecturers.drop("id_prodi"), "lecturer_no"),
            record_key,
            seed,
        )
    )


def _draw_term_count(seed: int) -> Column:
    status = F.col("status_mhs")
    ranges = [(status == name, bounds) for name, bounds in TERM_RANGE_BY_STATUS.items()]
    ranges.append(
        (
            (status == "Aktif") & (F.col("tahun_masuk") >= RECENT_ENTRY_YEAR),
            RECENT_ACTIVE_TERM_RANGE,
        )
    )
    term_counts = (
        F.when(condition, random_int("id_mhs", *bounds, seed, "terms"))
        for condition, bounds in ranges
    )
    return F.coalesce(
        *term_counts, random_int("id_mhs", *DEFAULT_TERM_RANGE, seed, "terms")
    ).cast("int")


def _build_sampling_pools(
    df: DataFrame, fallback_count: int, index_col: str
) -> DataFrame:
    """Index rows so each program has a contiguous range. Fallback rows are appended as copies with a null program."""
    id_col = df.columns[0]
    fallback_rows = (
        df.orderBy(id_col).limit(fallback_count).withColumn("id_prodi", F.lit(None))
    )
    sort_keys = {
        "_stands_in": F.isnull("id_prodi"),
        "_pool": F.coalesce("id_prodi", F.lit(0)),
    }
    indexed = assign_row_numbers(
        df.unionByName(fallback_rows).withColumns(sort_keys),
        [*sort_keys, id_col],
        index_col,
    )
    return save(indexed.drop(*sort_keys), "member-pools").rows


def _with_pool_range(
    students: DataFrame, pools: DataFrame, index_col: str, output_col: str
) -> DataFrame:
    """Add a struct with the ``first`` index and ``size`` of the pool each student samples from."""
    index_range = F.struct(F.min(index_col).alias("first"), F.count("*").alias("size"))
    pool_ranges = aggregate_by(pools, ["id_prodi"], **{output_col: index_range})
    fallback_range = (
        pool_ranges.filter(F.isnull("id_prodi")).select(output_col).scalar()
    )
    return lookup(students, pool_ranges, "id_prodi").withColumn(
        output_col, F.coalesce(output_col, fallback_range)
    )


def _with_random_grades(
    enrollments: DataFrame, record_key: Column, seed: int
) -> DataFrame:
    min_scores, letters, points = zip(*GRADE_SCALE, strict=True)
    reported_rating = F.rtrim("akreditasi_sma_asal")
    distributions = (
        F.when(reported_rating == rating, F.lit(list(pcts)))
        for rating, pcts in LETTER_PERCENTAGES.items()
    )
    with_percentages = enrollments.withColumn(
        "percentages",
        F.coalesce(*distributions, F.lit(list(DEFAULT_LETTER_PERCENTAGES))),
    )
    weights = {letter: F.col("percentages")[i] for i, letter in enumerate(letters)}

    def map_letter_to(values: tuple) -> Column:
        return map_labels(F.col("nilai_huruf"), dict(zip(letters, values, strict=True)))

    max_scores = (MAX_SCORE, *(min_score - 1 for min_score in min_scores[:-1]))
    score_hundredths = random_int(
        record_key,
        map_letter_to(min_scores) * 100,
        map_letter_to(max_scores) * 100,
        seed,
        "score",
    )
    return with_percentages.withColumn(
        "nilai_huruf", weighted_choice(record_key, weights, seed, "letter")
    ).withColumns(
        {
            "nilai_angka": (score_hundredths / 100).cast(SCORE),
            "bobot_nilai": map_letter_to(points).cast(POINTS),
        }
    )


def _with_gpas(grades: DataFrame) -> DataFrame:
    """Add running cumulative and term GPAs. A GPA that overflows its type is null.

    Plain window functions are sufficient because each student has at most a few dozen records.
    """

    def running_gpa(*partition_cols: str) -> Column:
        window = Window.partitionBy("id_mhs", *partition_cols).orderBy(
            *TERM_ORDER, "id_mk"
        )
        points = F.sum(to_fixed_point("bobot_nilai", 2) * F.col("sks")).over(window)
        credits = F.sum("sks").over(window)
        return round_quotient(points, F.greatest(credits, F.lit(1)), 2).try_cast(GPA)

    return grades.withColumn("ipk_kumulatif", running_gpa()).withColumn(
        "ip_semester", running_gpa("id_ta")
    )
