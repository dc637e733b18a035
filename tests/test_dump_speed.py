"""Tests that simple INSERT lines use the fast path when restoring a SQL dump. All statements are synthetic."""

from campusmart.schemas import schema
from campusmart.sources import scanners


def test_simple_inserts_are_split_without_token_scanning(monkeypatch):
    monkeypatch.setattr(scanners, "_SQL_STEP", None)
    line = b"INSERT INTO t VALUES (-1, 'E', 'it''s -- $$ /*')"
    assert scanners.SQL_STATEMENTS.cut(line + b";\n" + line + b";\n", 0) == (
        [line, b"\n" + line, b"\n"],
        0,
    )
