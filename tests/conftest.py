"""Shared fixtures for the Spark session and source table directories."""

import os
import random
import shutil
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from campusmart.plans.warehouse.model import FACTS, Warehouse
from campusmart.plans.warehouse.queries import load_warehouse
from campusmart.session import build_session
from campusmart.sources import retry
from campusmart.sources.catalog import Sources
from tests.awkward import EXTRACT_DATES, generate_edge_case_tables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def loaded_once(spark, awkward_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    load_warehouse(spark, awkward_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture
def warehouse(spark, loaded_once, tmp_path) -> Warehouse:
    """Return a per-test copy of the warehouse after an initial load of the edge-case tables."""
    return Warehouse(spark, shutil.copytree(loaded_once, f"{tmp_path}/warehouse"))


@pytest.fixture(scope="session")
def deliveries(spark, tmp_path_factory) -> list[Sources]:
    """Split the edge-case tables into an initial load and two incremental batches.

    The initial load has the master data and a third of the transactions. The incremental batches have the remaining
    transactions and the change log.
    """
    tables = generate_edge_case_tables()
    rng = random.Random(0)
    batches = [
        {
            name: rows
            for name, rows in tables.items()
            if name not in (*FACTS.values(), "perubahan_master")
        },
        {},
        {},
    ]
    for name in FACTS.values():
        for row in tables[name]:
            rng.choice(batches).setdefault(name, []).append(row)
    for row in tables["perubahan_master"]:
        batches[1 + (row["tgl_ekstrak"] > EXTRACT_DATES[2])].setdefault(
            "perubahan_master", []
        ).append(row)
    return [
        Sources(spark, write_sources(tmp_path_factory.mktemp("delivery"), **batch))
        for batch in batches
    ]


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""

    def create_df(schema: StructType | str, *rows: tuple) -> DataFrame:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture(autouse=True)
def no_pause_between_retries(monkeypatch):
    monkeypatch.setattr(retry, "PAUSE_SECONDS", 0)
