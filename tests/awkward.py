"""A small university dataset covering every edge case that the sources allow.

All names and texts are synthetic, and many are deliberately malformed.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "true",
    "it's; (a), 'b'::text",
    'say "hi", \\ back\\',
    "line\nbreak\r\nand\rmore",
    "<a & b> _x000D_",
    "澄嵐 🎓 é",
    "\u3000padded\xa0",
    "x" * 3000,
    "VALUES (1, 2);",
    "#007",
]
STATUSES = [
    "Aktif",
    "Lulus",
    "Lulus",
    "DO",
    "DO",
    "Cuti",
    " LULUS\t",
    "lulus",
    "do\xa0",
    "",
    "Lulus x",
]
SCHOOLS = [
    "SMA Satu",
    "SMA Dua",
    "SMK Tiga 澄",
    "MA Empat",
    "sma satu",
    "SMA Lima",
    "SMA Enam",
    "ab",
]
EXTRACT_DATES = [
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 2, 1),
    date(2026, 5, 1),
    date(2026, 7, 31),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table.

    Foreign keys in the transaction tables are skewed: for each, about a third of the rows share one hot key.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_ids(count: int) -> list[int]:
        values = [
            -7,
            0,
            2**40,
            2**62 + 1,
            2**62 + 2,
            *rng.sample(range(1, 20 * count), count - 5),
        ]
        return rng.sample(values, count)

    def maybe_null(value, null_rate: float = 0.15):
        return None if rng.random() < null_rate else value

    def skewed_key(keys: list[int]) -> int:
        return keys[0] if rng.random() < 1 / 3 else choice(keys)

    def fuzz_text(default: str) -> str:
        return choice(EDGE_CASE_TEXTS) if rng.random() < 0.3 else default

    def random_date(start: date, days: int) -> date:
        return start + timedelta(rng.randrange(days))

    def random_score(max_score: int, scale: int) -> Decimal | None:
        max_unscaled = max_score * 10**scale
        unscaled = (
            choice([0, -5, max_unscaled, max_unscaled + 1])
            if rng.random() < 0.2
            else rng.randrange(max_unscaled)
        )
        return maybe_null(Decimal(unscaled).scaleb(-scale))

    def random_school_name() -> str | None:
        name = choice(SCHOOLS)
        return maybe_null(
            choice(
                [
                    name,
                    name,
                    f"\t{name} ",
                    name.upper(),
                    name[1:],
                    name + "xy",
                    name + "xyz",
                    fuzz_text(name),
                ]
            )
        )

    program_ids = random_ids(9)
    term_ids = random_ids(18)
    lecturer_ids = random_ids(12)
    course_ids = random_ids(14)
    student_ids = random_ids(130)
    enrollment_ids = random_ids(2600)
    province_codes = ["08", "8", "11", "102", "9", "75"]

    def make_program(program_id: int) -> dict:
        return {
            "id_prodi": program_id,
            "kode_prodi": choice(["AB", "🎓BCD", "KIM2", ""]),
            "nama_prodi": choice(
                [
                    "Kimia",
                    "KIMIA",
                    "label",
                    'Seni, "Rupa"',
                    "a.b`c",
                    "dua\nbaris",
                    " Hukum ",
                ]
            ),
            "jenjang": choice(["S1", "S2"]),
            "id_fakultas": choice([1, 2, 3, 99]),
            "akreditasi_prodi": maybe_null(choice(["A ", "C ", "  ", " B"])),
        }

    def make_term(term_id: int) -> dict:
        year = choice([2018, 2019, 2020, 2022, 2023, 2024, 2025])
        semester = choice([1, 1, 2, 2, 3, 0])
        return {
            "id_ta": term_id,
            "kode_ta": fuzz_text(f"{year}-{semester}"),
            "tahun_mulai": year,
            "semester": semester,
        }

    def make_lecturer(lecturer_id: int) -> dict:
        return {
            "id_dosen": lecturer_id,
            "nidn": fuzz_text(f"0{rng.randrange(9)}"),
            "nama_dosen": choice(EDGE_CASE_TEXTS),
            "id_prodi": choice(program_ids),
            "jabatan_akademik": maybe_null(fuzz_text("Lektor")),
            "pendidikan_terakhir": maybe_null("S3"),
            "tgl_masuk": maybe_null(random_date(date(1990, 1, 1), 9000)),
            "status_aktif": rng.random() < 0.7,
        }

    def make_course(course_id: int) -> dict:
        return {
            "id_mk": course_id,
            "kode_mk": fuzz_text(f"MK{rng.randrange(9)}"),
            "nama_mk": fuzz_text("Aljabar"),
            "sks": choice([0, 2, 3, 4, 6, -1]),
            "semester_ke": rng.randint(1, 8),
            "id_prodi": choice(program_ids),
            "jenis_mk": choice(["Wajib", "Pilihan"]),
        }

    def make_student(student_id: int) -> dict:
        return {
            "id_mhs": student_id,
            "nim": fuzz_text(f"00{rng.randrange(300)}"),
            "nama_mhs": fuzz_text(
                choice(["Ana Bani", " ana bani", "Ána Bani", "Ana  Bani"])
            ),
            "jenis_kelamin": choice(["L", "P", "LP"]),
            "tgl_lahir": maybe_null(random_date(date(2000, 1, 1), 40)),
            "kode_provinsi_asal": maybe_null(
                choice([*province_codes, "", " 11", "404"])
            ),
            "nama_sma_asal": random_school_name(),
            "akreditasi_sma_asal": maybe_null("A "),
            "id_prodi": skewed_key(program_ids),
            "tahun_masuk": choice([2016, 2019, 2019, 2020, 2021, 2022, 2026]),
            "status_mhs": choice(STATUSES),
        }

    def make_wage(code: int | None) -> dict:
        amounts = [2_499_999, 2_500_000, 3_499_999, 3_500_000, 2_345_000, 0]
        wages = {
            f"ump_{year}": maybe_null(choice(amounts)) for year in range(2023, 2027)
        }
        return {"kode_provinsi": code, "nama_provinsi": maybe_null("Lain"), **wages}

    def make_enrollment(row_id: int) -> dict:
        return {
            "id_krs": row_id,
            "id_mhs": skewed_key(student_ids),
            "id_mk": skewed_key(course_ids),
            "id_ta": skewed_key(term_ids),
            "id_dosen": skewed_key(lecturer_ids),
            "tanggal_krs": choice(
                [date(2025, 12, 29), random_date(date(2025, 3, 1), 450)]
            ),
            "status_krs": choice(
                ["Disetujui"] * 9 + ["Pending", "Dibatalkan", "disetujui"]
            ),
        }

    def make_grade(row_id: int) -> dict:
        return {
            "id_nilai": row_id,
            "id_krs": skewed_key(enrollment_ids),
            "nilai_angka": random_score(100, 2),
            "nilai_huruf": maybe_null(
                choice(["A ", "AB", "B ", "BC", "C ", "D ", "E ", "a ", " A", "  "])
            ),
            "bobot_nilai": random_score(4, 1),
            "ip_semester": random_score(4, 3),
            "ipk_kumulatif": choice([random_score(4, 3), Decimal("3.500")]),
            "tgl_input": choice(
                [choice(EXTRACT_DATES), random_date(date(2025, 3, 1), 500)]
            ),
        }

    def make_application(row_id: int) -> dict:
        return {
            "id_pendaftaran": row_id,
            "id_mhs": skewed_key(student_ids),
            "id_ta": skewed_key(term_ids),
            "jalur_masuk": choice(["SNBP", " snbp\t", "Mandiri", "", "it's"]),
            "tanggal_daftar": random_date(date(2025, 6, 1), 300),
            "status_diterima": rng.random() < 0.6,
        }

    change_log_specs = {
        "mahasiswa": (make_student, student_ids, 250),
        "dosen": (make_lecturer, lecturer_ids, 25),
        "mata_kuliah": (make_course, course_ids, 30),
        "program_studi": (make_program, program_ids, 12),
        "tahun_akademik": (make_term, term_ids, 25),
        "ump_provinsi": (make_wage, [8, 11, 75, 404], 6),
    }
    changes = [
        {"tgl_ekstrak": choice(EXTRACT_DATES), "nama_tabel": table}
        | {
            column: maybe_null(value, 0.1)
            for column, value in make_row(skewed_key(keys)).items()
        }
        for table, (make_row, keys, count) in change_log_specs.items()
        for _ in range(count)
    ]
    changes = [
        {"id_perubahan": change_id} | change
        for change_id, change in zip(random_ids(len(changes)), changes, strict=True)
    ]

    lookups = [("fakultas", "F1", "Teknik"), ("fakultas", "11", "Hukum")]
    lookups += [
        ("provinsi", code, choice(["Barat", "Timur, Jauh", "Utara", "Selatan"]))
        for code in province_codes
    ]
    return {
        "referensi": [
            {"id_ref": ref_id, "jenis": kind, "kode": code, "nama": name}
            for ref_id, (kind, code, name) in enumerate(lookups, start=1)
        ],
        "program_studi": [make_program(program_id) for program_id in program_ids[:-2]],
        "tahun_akademik": [make_term(term_id) for term_id in term_ids[:-3]],
        "ump_provinsi": [
            {"no_baris": n} | make_wage(code)
            for n, code in enumerate([8, 11, 102, 9, 11, None, 404, 102])
        ],
        "akreditasi_sma": [
            {
                "no_baris": line_number,
                "berkas": choice(["a.xlsx", "_b c+%.xlsx", "d/é"]),
                "nama_sekolah": maybe_null(
                    choice(
                        [
                            choice(SCHOOLS),
                            f" {choice(SCHOOLS)}\n",
                            fuzz_text("SMA Tujuh"),
                        ]
                    )
                ),
                "akreditasi": maybe_null(
                    choice(["A", "A", "B", "B", "C", "C", "TT", "a", "", "A\n"])
                ),
            }
            for line_number in random_ids(30)
        ],
        "dosen": [make_lecturer(lecturer_id) for lecturer_id in lecturer_ids[:-3]],
        "mata_kuliah": [make_course(course_id) for course_id in course_ids[:-3]],
        "mahasiswa": [make_student(student_id) for student_id in student_ids[:-15]],
        "pendaftaran": [make_application(row_id) for row_id in random_ids(200)],
        "krs": [make_enrollment(row_id) for row_id in enrollment_ids[:-50]],
        "nilai_mahasiswa": [make_grade(row_id) for row_id in random_ids(4000)],
        "perubahan_master": changes + rng.sample(changes, 40),
    }
