"""Command line entry points: ``python -m campusmart <command> --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from campusmart.operators.constraints import ConstraintViolation, raise_on_violations
from campusmart.plans.kpi import jobs
from campusmart.plans.kpi.summaries import refresh_kpis
from campusmart.plans.listing import discover_all_queries
from campusmart.plans.quality.audits import check_schema_constraints
from campusmart.plans.warehouse.capture import capture_changes
from campusmart.plans.warehouse.database_load import (
    copy_to_database,
    load_into_database,
)
from campusmart.plans.warehouse.erasure import erase_students
from campusmart.plans.warehouse.extracts import ChangeExtracts, Extract, FullExtract
from campusmart.plans.warehouse.facts import Facts
from campusmart.plans.warehouse.following import follow_extract
from campusmart.plans.warehouse.increments import load_increment, start_increments
from campusmart.plans.warehouse.integrity import audit_star
from campusmart.plans.warehouse.load import build_warehouse
from campusmart.plans.warehouse.model import LoadRules, Warehouse
from campusmart.plans.warehouse.repair import repair_enrollment_keys
from campusmart.plans.warehouse.star_export import (
    export_wide_grades,
    denormalize_grades,
)
from campusmart.plans.warehouse.validation import load_validated
from campusmart.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from campusmart.session import build_session
from campusmart.sources.catalog import DATABASE_TABLES, Sources, stage_database
from campusmart.sources.csv_files import export_csv, read_csv
from campusmart.sources.database import CONNECTIONS, Database
from campusmart.sources.sql_dump import restore_all_tables
from campusmart.sources.stored import StoredTable
from campusmart.sources.wages import store_wage_history
from campusmart.streaming.feeds import read_source_stream
from campusmart.streaming.gpa_trend import GpaTrendFeed
from campusmart.streaming.grade_fact import GradeFactFeed
from campusmart.streaming.grade_turnaround import GradeTurnaroundFeed
from campusmart.streaming.student_history import StudentHistoryFeed
from campusmart.streaming.weekly_enrollments import WeeklyEnrollmentsFeed

FEEDS = (
    "grade-fact",
    "gpa-trend",
    "student-history",
    "weekly-enrollments",
    "grade-turnaround",
)

_SHARED_OPTIONS = {
    "source": "folder of the source tables",
    "warehouse": "folder of the warehouse",
    "output": "folder to write to",
    "url": "JDBC address of the database",
}

_RULE_OPTIONS = {
    "fallback_key": "key on which the facts of an unknown member are booked",
    "default_credits": "credits of an unknown course",
    "unlisted_school": "rating of a school that is not listed",
    "on_time_terms": "most terms in which a graduation is on time",
    "wage_year": "year of the minimum wage that tiers go by",
}

type Options = argparse.Namespace


def extract(spark: SparkSession, options: Options) -> None:
    """Copy the operational tables from a database into a source folder."""
    stage_database(spark, _build_database(options), options.output, options.tables)


def load(spark: SparkSession, options: Options) -> DataFrame:
    """Load the warehouse, for the first time or again. Repeat a stopped load with the same run time to resume it."""
    offered = _build_extract(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    gate = {
        "source": lambda _: check_schema_constraints(offered.sources),
        "star": audit_star,
    }.get(options.gate)
    build_warehouse(
        offered, warehouse, options.run_time, options.tables, _rules(options), gate
    )
    return warehouse.control_totals()


def load_valid(spark: SparkSession, options: Options) -> DataFrame:
    """Load only the rows that meet the source's constraints, keep the others with their reason, and count both."""
    offered = _build_full_extract(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    return load_validated(
        offered, warehouse, options.run_time, options.strict, _rules(options)
    )


def capture(spark: SparkSession, options: Options) -> DataFrame:
    """Store what differs between a complete extract and the one before, and version the changed students."""
    offered = _build_full_extract(spark, options)
    return capture_changes(
        offered.sources,
        Warehouse(spark, options.warehouse),
        offered.load_date,
        _rules(options),
    )


def follow(spark: SparkSession, options: Options) -> DataFrame | None:
    """Bring the warehouse to a complete extract by applying only what was inserted, updated or deleted."""
    offered = _build_full_extract(spark, options)
    folders = (options.state, options.warehouse)
    state, warehouse = (Warehouse(spark, folder) for folder in folders)
    return follow_extract(
        offered.sources, state, warehouse, offered.load_date, _rules(options)
    )


def erase(spark: SparkSession, options: Options) -> None:
    """Erase students from the warehouse, and print the replaced folders, which you must remove to finish."""
    students = read_csv(spark, options.students, SOURCE_SCHEMAS["mahasiswa"][:1])
    sources = Sources(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    for folder in erase_students(students, sources, warehouse, options.fallback_key):
        print(folder)


def load_database(spark: SparkSession, options: Options) -> None:
    """Load a warehouse that is kept in a database, for the first time or again."""
    load_into_database(
        _build_extract(spark, options),
        _build_database(options),
        options.run_time,
        _rules(options),
    )


def increment(spark: SparkSession, options: Options) -> DataFrame:
    """Update the warehouse from a folder of new transactions and log rows, and list the changed fact rows."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.start:
        start_increments(
            _build_full_extract(spark, options),
            warehouse,
            options.run_time,
            _rules(options),
        )
        return warehouse.control_totals()
    return load_increment(
        Sources(spark, options.source), warehouse, options.run_time, _rules(options)
    )


def restore(spark: SparkSession, options: Options) -> DataFrame:
    """Restore every table of a SQL text dump by the dump's own definitions, and describe their columns."""
    return restore_all_tables(spark, options.dump, options.output)


def wages(spark: SparkSession, options: Options) -> DataFrame:
    """Store the minimum wages by province and year from a folder of successive CSV releases."""
    return store_wage_history(spark, options.releases, options.output)


def check(spark: SparkSession, options: Options) -> None:
    """Check the keys of a stored warehouse, and fail with a list of the broken rules if there are any."""
    raise_on_violations(audit_star(Warehouse(spark, options.warehouse).snapshot()))


def repair(spark: SparkSession, options: Options) -> DataFrame:
    """Re-key the enrolment facts of members that reached the dimensions late."""
    return repair_enrollment_keys(
        Sources(spark, options.source), Warehouse(spark, options.warehouse)
    )


def kpis(spark: SparkSession, options: Options) -> DataFrame:
    """Export the four KPIs as CSV: from a warehouse, from summaries of its terms, or from a SQL dump of one."""
    if options.dump:
        return jobs.kpi_overview(
            jobs.export_kpis_from_dump(spark, options.dump, options.output)
        )
    warehouse = Warehouse(spark, options.warehouse)
    if options.summaries:
        return jobs.kpi_overview(
            refresh_kpis(
                warehouse, options.summaries, options.output, options.fallback_key
            ).kpis
        )
    return jobs.kpi_overview(jobs.export_kpis(spark, warehouse, options.output))


def reports(spark: SparkSession, options: Options) -> DataFrame:
    """Store the tables behind the charts, from exported KPI files."""
    return jobs.report_overview(
        jobs.publish_reports(spark, options.kpis, options.output)
    )


def export_star(spark: SparkSession, options: Options) -> DataFrame:
    """Export the grades joined to all dimensions, with one folder per academic year."""
    return export_wide_grades(
        denormalize_grades(Warehouse(spark, options.warehouse).snapshot()),
        options.output,
    )


def refresh_database(spark: SparkSession, options: Options) -> None:
    """Bring a database up to date with the warehouse in one transaction: upsert dimensions and replace facts."""
    copy_to_database(
        Warehouse(spark, options.warehouse), _build_database(options), options.tables
    )


def sql(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run a SQL query over the warehouse's tables, and show it or export it as CSV."""
    Warehouse(spark, options.warehouse).register_views()
    result = spark.sql(options.statement)
    if not options.output:
        return result
    print(export_csv(result, options.output))
    return None


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query on source tables, and optionally store its result and whatever else it writes."""
    run = discover_all_queries()[options.name]
    folders = {
        "output_dir": options.output and f"{options.output}/work",
        "warehouse_dir": options.warehouse,
    }
    taken = {
        name: folder
        for name, folder in folders.items()
        if name in inspect.signature(run).parameters
    }
    result = run(spark, options.source, **taken)
    if not options.output:
        return result
    table = StoredTable(spark, f"{options.output}/result", result.schema)
    table.full_refresh(result, allow_empty=True)
    return table.read()


def stream(spark: SparkSession, options: Options) -> DataFrame:
    """Start or resume a feed on the Parquet files that arrive in <inbox>/<table name>."""
    sources = Sources(spark, options.source)

    def arrivals(table: str) -> DataFrame:
        return read_source_stream(
            spark, f"{options.inbox}/{table}", table, options.files_per_batch
        )

    match options.feed:
        case "student-history":
            feed = StudentHistoryFeed
            inputs = (arrivals("perubahan_master"), sources["mahasiswa"])
        case "weekly-enrollments":
            feed = WeeklyEnrollmentsFeed
            inputs = (arrivals("krs"), sources["mata_kuliah"])
        case "grade-turnaround":
            feed = GradeTurnaroundFeed
            inputs = (arrivals("krs"), arrivals("nilai_mahasiswa"))
        case _:
            if not options.warehouse:
                raise SystemExit(
                    f"The feed {options.feed} takes its keys from --warehouse"
                )
            feed = GradeFactFeed if options.feed == "grade-fact" else GpaTrendFeed
            facts = Facts(FullExtract(sources), Warehouse(spark, options.warehouse))
            inputs = arrivals("nilai_mahasiswa"), feed.prepare(facts)
    job = feed(spark, options.output)
    job.start(*inputs, every=options.every).awaitTermination()
    return job.result()


def _build_full_extract(spark: SparkSession, options: Options) -> FullExtract:
    sources = Sources(spark, options.source, options.wage_csv, options.school_workbooks)
    return FullExtract(sources, options.masters_date or options.run_time.date())


def _build_extract(spark: SparkSession, options: Options) -> Extract:
    masters = _build_full_extract(spark, options)
    if options.changes is None:
        return masters
    as_one_load_on = options.run_time.date() if options.changes == "latest" else None
    return ChangeExtracts(masters.sources, options.first, options.last, as_one_load_on)


def _rules(options: Options) -> LoadRules:
    return LoadRules(**{name: getattr(options, name) for name in _RULE_OPTIONS})


def _add_rule_options(option: Callable, *names: str) -> None:
    for name in names:
        usual = getattr(LoadRules, name)
        meaning = _RULE_OPTIONS[name]
        option(
            f"--{name.replace('_', '-')}",
            type=type(usual),
            default=usual,
            help=f"{meaning}; default: {usual}",
        )


def _build_database(options: Options) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(options.url, properties, options.connections)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. The chosen command's function ends up in ``run``."""
    parser = argparse.ArgumentParser(
        prog="campusmart", description="A warehouse for university records."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *required: str) -> Callable:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in required:
            added.add_argument(f"--{name}", required=True, help=_SHARED_OPTIONS[name])
        if "url" in required:
            added.add_argument(
                "--properties",
                type=Path,
                help="JSON file of connection properties, such as the user",
            )
            added.add_argument(
                "--connections",
                type=int,
                default=CONNECTIONS,
                help="per table; default: %(default)s",
            )
        if run is kpis:
            origin = added.add_mutually_exclusive_group(required=True)
            origin.add_argument("--warehouse", help=_SHARED_OPTIONS["warehouse"])
            origin.add_argument("--dump", help="file or folder of a SQL text dump")
        return added.add_argument

    option = command(extract, "url", "output")
    option(
        "--tables",
        nargs="+",
        choices=SOURCE_SCHEMAS,
        default=DATABASE_TABLES,
        metavar="TABLE",
    )

    def loading(run: Callable, *required: str) -> Callable:
        option = command(run, "source", *required)
        option(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )
        option(
            "--masters-date",
            type=date.fromisoformat,
            help="day of the master tables; default: that of the run",
        )
        option("--wage-csv", help="file or folder of minimum wages")
        option("--school-workbooks", help="workbook or folder of school ratings")
        _add_rule_options(option, *_RULE_OPTIONS)
        if run in (load, load_database):
            option(
                "--changes",
                choices=("each", "latest"),
                help="load the change log: each extract, or latest rows",
            )
            option(
                "--first",
                type=date.fromisoformat,
                help="with --changes: date of the first extract to load",
            )
            option(
                "--last",
                type=date.fromisoformat,
                help="with --changes: date of the last extract to load",
            )
        return option

    some_tables = {
        "nargs": "+",
        "choices": WAREHOUSE_SCHEMAS,
        "default": tuple(WAREHOUSE_SCHEMAS),
        "metavar": "TABLE",
    }
    option = loading(load, "warehouse")
    option("--tables", **some_tables)
    option(
        "--gate",
        choices=("source", "star"),
        help="publish nothing if these tables break one of their constraints",
    )

    option = command(erase, "source", "warehouse")
    option(
        "--students", required=True, help="CSV file or folder with the column id_mhs"
    )
    _add_rule_options(option, "fallback_key")

    option = command(kpis, "output")
    option(
        "--summaries",
        help="with --warehouse: folder of term summaries, so that only changed terms are read",
    )
    _add_rule_options(option, "fallback_key")

    loading(load_valid, "warehouse")(
        "--strict", action="store_true", help="publish nothing if any row is refused"
    )
    loading(capture, "warehouse")
    loading(follow, "warehouse")(
        "--state",
        required=True,
        help="folder of the change capture, beside the warehouse",
    )
    loading(load_database, "url")
    loading(increment, "warehouse")(
        "--start", action="store_true", help="load in full, ready for later increments"
    )
    command(restore, "output")(
        "--dump", required=True, help="file or folder of a SQL text dump"
    )
    command(wages, "output")(
        "--releases",
        required=True,
        help="folder of CSV files, named in order of release",
    )
    command(check, "warehouse")
    command(repair, "source", "warehouse")
    command(reports, "output")(
        "--kpis", required=True, help="folder of the KPI exports"
    )
    command(export_star, "warehouse", "output")
    command(refresh_database, "warehouse", "url")("--tables", **some_tables)

    option = command(sql, "warehouse")
    option("statement")
    option("--output", help=_SHARED_OPTIONS["output"])

    option = command(query, "source")
    option(
        "name",
        choices=discover_all_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    option("--warehouse", help="warehouse that pending_student_versions compares with")
    option("--output", help=_SHARED_OPTIONS["output"])

    option = command(stream, "source", "output")
    option("feed", choices=FEEDS)
    option(
        "--inbox",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    option("--warehouse", help=_SHARED_OPTIONS["warehouse"])
    option(
        "--every",
        help="keep running and poll at this interval, like '1 minute'; default: stop when caught up",
    )
    option("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.run(build_session(), options)
    except ConstraintViolation as violation:
        raise SystemExit(str(violation)) from violation
    if result is not None:
        result.show(truncate=60)
