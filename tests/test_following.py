"""Tests that change data capture (CDC) from full extracts yields the same warehouse as a full load of each extract."""

import random
from datetime import date, time
from pathlib import Path

import pytest

from campusmart.cli import main
from campusmart.plans.warehouse.model import FACTS, Warehouse
from campusmart.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from campusmart.session import run_concurrently
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_tuples


def mutate_tables(tables: dict[str, list[dict]], seed: int) -> dict[str, list[dict]]:
    """Return the tables with random rows deleted and others updated with one value copied from a random row."""
    rng, mutated = random.Random(seed), {}
    for table in (
        "tahun_akademik",
        "program_studi",
        "mahasiswa",
        "dosen",
        "mata_kuliah",
        *FACTS.values(),
    ):
        mutated[table] = [
            dict(row)
            for row in tables[table]
            if table == "mata_kuliah" or rng.random() < 0.85
        ]
        for row in rng.sample(mutated[table], len(mutated[table]) // 4):
            column = rng.choice(SOURCE_SCHEMAS[table].names[1:])
            row[column] = rng.choice(tables[table]).get(column)
    return tables | mutated


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[dict]]:
    """Collect the star schema tables without their load dates, plus the net counts per member and term."""
    snapshot = warehouse.snapshot()
    tables = {
        name: snapshot.published(name).drop("tgl_load", "tgl_update_dw")
        for name in WAREHOUSE_SCHEMAS
    }
    counts_df = (
        snapshot["member_terms"]
        .groupBy("member", "member_id", "id_ta")
        .sum("enrollments", "applications")
    )
    tables["member_terms"] = counts_df.filter((counts_df[3] != 0) | (counts_df[4] != 0))
    rows_by_table = run_concurrently(
        warehouse.spark, lambda name: collect_sorted_tuples(tables[name]), tables
    )
    return {
        name: [dict(zip(tables[name].columns, row)) for row in rows]
        for name, rows in rows_by_table.items()
    }


def diff_snapshots(
    before: dict[str, list[dict]], after: dict[str, list[dict]]
) -> list[tuple]:
    changes = []
    for fact in FACTS:
        old, new = (
            {row[WAREHOUSE_SCHEMAS[fact].names[0]]: row for row in snapshot[fact]}
            for snapshot in (before, after)
        )
        changes += [(fact, key, "deleted", []) for key in old.keys() - new.keys()]
        changes += [(fact, key, "inserted", []) for key in new.keys() - old.keys()]
        for key in old.keys() & new.keys():
            if changed_columns := sorted(
                name for name in old[key] if old[key][name] != new[key][name]
            ):
                changes.append((fact, key, "updated", changed_columns))
    return sorted(changes)


@pytest.fixture
def folders(spark, tmp_path) -> list[Warehouse]:
    return [
        Warehouse(spark, f"{tmp_path}/{name}")
        for name in ("state", "followed", "reloaded")
    ]


def test_follow_command_captures_and_loads_initial_extract(awkward_dir, folders):
    state, warehouse, _ = folders
    main(
        [
            "follow",
            "--source",
            awkward_dir,
            "--state",
            state.folder,
            "--warehouse",
            warehouse.folder,
        ]
    )
    assert (
        warehouse["fact_krs"].count()
        == state["captured/krs"].count()
        == len(generate_edge_case_tables()["krs"])
    )
    assert warehouse.snapshot().capture.run == state.snapshot().runs[-1]
