"""Control tables stored alongside the star schema and published with it on each run."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from campusmart.operators.checksums import NODES_SCHEMA
from campusmart.schemas import (
    BOOLEAN,
    DATE,
    FACT_CHANGES_SCHEMA,
    INT,
    LONG,
    SOURCE_SCHEMAS,
    TEXT,
    TEXTS,
    schema,
)
from campusmart.sources.bucketed import BucketedTable
from campusmart.sources.stored import StoredTable

MIN_BUCKETS = 8

# ID and hash of each processed change log row, used to detect redelivered rows.
PROCESSED_CHANGE_SCHEMA = schema(id_perubahan=LONG, row_hash=LONG)

# The latest source values of the student attributes that facts depend on. The profile adds the values assigned to those facts.
STUDENT_STATE_SCHEMA = schema(
    id_mhs=LONG,
    id_prodi=LONG,
    kode_provinsi_asal=TEXT,
    status_mhs=TEXT,
    in_source=BOOLEAN,
)
STUDENT_PROFILE_SCHEMA = schema(
    STUDENT_STATE_SCHEMA,
    sk_mahasiswa=LONG,
    sk_prodi=LONG,
    sk_demografi=LONG,
    tepat_waktu_flag=INT,
)

# Transaction counts per term for each student, course and lecturer. ``member`` holds the name of the ID column.
MEMBER_TERMS_SCHEMA = schema(
    member=TEXT, member_id=LONG, id_ta=LONG, enrollments=LONG, applications=LONG
)

# Source tables whose rows become facts only once their parent row arrives, mapped to the foreign key of that parent.
PENDING_ID_COLUMNS = {"nilai_mahasiswa": "id_krs", "pendaftaran": "id_mhs"}

CAPTURED_CHANGE_SCHEMA = schema(
    run_no=LONG,
    extract_date=DATE,
    action=TEXT,
    changed_columns=TEXTS,
    sk_mahasiswa=LONG,
)
VALIDATION_REPORT_SCHEMA = schema(table_name=TEXT, reason=TEXT, row_count=LONG)


def get_control_table(spark: SparkSession, path: str, name: str) -> StoredTable:
    """Return the control table for ``name``, which is either ``<kind>`` or ``<kind>/<tracked table>``."""

    def make_table(table_schema: StructType, *sort_by: str) -> StoredTable:
        return StoredTable(spark, path, table_schema, sort_by=sort_by)

    match name.split("/"):
        case ["receipts", _]:
            return make_table(PROCESSED_CHANGE_SCHEMA)
        case ["fact_changes"]:
            return make_table(FACT_CHANGES_SCHEMA)
        case ["sources", source]:
            return make_table(SOURCE_SCHEMAS[source])
        case ["student_profiles"]:
            bucket_options = {
                "key": "id_mhs",
                "serial": "sk_mahasiswa",
                "least_buckets": MIN_BUCKETS,
            }
            return BucketedTable(spark, path, STUDENT_PROFILE_SCHEMA, **bucket_options)
        case ["member_terms"]:
            return make_table(MEMBER_TERMS_SCHEMA, "member_id")
        case ["waiting", source]:
            return make_table(
                SOURCE_SCHEMAS[source],
                PENDING_ID_COLUMNS[source],
                SOURCE_SCHEMAS[source].names[0],
            )
        case ["captured", source]:
            return make_table(
                schema(SOURCE_SCHEMAS[source], CAPTURED_CHANGE_SCHEMA),
                SOURCE_SCHEMAS[source].names[0],
            )
        case ["checksums", _]:
            return StoredTable(spark, path, NODES_SCHEMA, partition_by="level")
        case ["rejected", source]:
            return make_table(schema(SOURCE_SCHEMAS[source], reason=TEXT))
        case ["validation_report"]:
            return make_table(VALIDATION_REPORT_SCHEMA)
        case ["erased", source]:
            return make_table(SOURCE_SCHEMAS[source][:1])
    raise KeyError(name)
