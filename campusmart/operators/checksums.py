"""Diff two snapshots of a table without joining them in full.

A Merkle-style checksum tree covers the key space: each leaf is a narrow key range, and each inner node has 64 children.
Two trees are compared top-down, descending only into mismatched nodes, so only rows in mismatched leaves need a join.
Each node has two checksums, each the XOR of randomly salted 64-bit row hashes. The checksums are therefore independent
of row order and can be partially aggregated within each task.
"""

import secrets
from dataclasses import dataclass
from itertools import pairwise
from statistics import median_low
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.key_filters import KeyFilter
from campusmart.operators.ordering import duplicate_key_error
from campusmart.schemas import INT, LONG, schema
from campusmart.sources.scratch import save

NODES_SCHEMA = schema(
    level=INT, node=LONG, row_count=LONG, checksum_1=LONG, checksum_2=LONG
)

LEAF_ROWS = 16

_LEVELS = 3
_FAN_OUT_BITS = 6
_QUANTILES = 64

# Types whose values fit in eight bytes.
_FIXED_WIDTH_TYPES = (
    IntegralType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_MAX_LONG_DIGITS = 18


@dataclass(frozen=True)
class ChecksumTree:
    """Checksum tree layout over an integer ``key``. Nodes are comparable only if their layout and salt match."""

    key: str
    leaf_bits: int
    salt: str

    @classmethod
    def fitted_to(cls, df: DataFrame, key: str, rows_per_leaf: int = LEAF_ROWS) -> Self:
        """Build a tree whose leaves hold up to about ``rows_per_leaf`` rows at the median key density."""
        fractions = [i / _QUANTILES for i in range(_QUANTILES + 1)]
        row_count, quantiles = df.agg(
            F.count(key), F.percentile_approx(key, fractions)
        ).first()
        median_span = median_low(
            high - low for low, high in pairwise(quantiles or (0, 0))
        )
        key_spacing = max(1, median_span * _QUANTILES // max(row_count, 1))
        leaf_bits = (key_spacing * rows_per_leaf).bit_length() - 1
        return cls(
            key, min(leaf_bits, 63 - _LEVELS * _FAN_OUT_BITS), secrets.token_hex(8)
        )

    def nodes(self, df: DataFrame) -> DataFrame:
        """Compute all non-empty nodes in one scan. Every column is hashed, and null is distinct from any value."""
        inputs = [
            expr
            for field in df.schema
            for expr in (F.isnull(field.name), *_get_hash_inputs(field, self.salt))
        ]
        hashes = {
            f"checksum_{n}": F.xxhash64(F.lit(f"{n}:{self.salt}"), *inputs)
            for n in (1, 2)
        }
        hashed = df.select(F.col(self.key).cast("long"), *hashes.values()).toDF(
            "key", *hashes
        )
        path = F.array(
            *(
                F.shiftright("key", self.leaf_bits + level * _FAN_OUT_BITS)
                for level in range(_LEVELS)
            )
        )
        exploded = hashed.select(*hashes, F.posexplode(path).alias("level", "node"))
        return aggregate_by(
            exploded,
            ["level", "node"],
            row_count=F.count("*"),
            **{name: F.bit_xor(name) for name in hashes},
        )

    def differing_leaves(
        self, nodes: DataFrame, other_nodes: DataFrame
    ) -> KeyFilter | None:
        """Return a key filter for the leaves that differ between two trees, or None if the trees match."""
        all_nodes = nodes.unionByName(other_nodes)
        mismatched = None
        for level in reversed(range(_LEVELS)):
            candidates = all_nodes.filter(F.col("level") == level)
            if mismatched is not None:
                is_child = F.shiftright("node", _FAN_OUT_BITS).eqNullSafe(
                    F.col("parent")
                )
                candidates = candidates.join(
                    mismatched.toDF("parent"), is_child, "left_semi"
                )
            unmatched = (
                candidates.groupBy(*NODES_SCHEMA.names)
                .count()
                .filter(F.col("count") == 1)
            )
            mismatched, mismatch_count, _ = save(
                unmatched.select("node"), "differing-nodes"
            )
            if not mismatch_count:
                return None
        return KeyFilter(mismatched.toDF(self.key), self.key, self.leaf_bits)


def _get_hash_inputs(field: StructField, salt: str) -> list[Column]:
    """Return the expressions that represent a field in the row hash.

    Strings longer than eight bytes can be crafted to collide in xxHash under many salts. Short strings are therefore
    hashed in eight-byte chunks, and longer ones through their salted SHA-256 digest.
    """
    dtype, value = field.dataType, F.col(field.name)
    if isinstance(dtype, _FIXED_WIDTH_TYPES) or (
        isinstance(dtype, DecimalType) and dtype.precision <= _MAX_LONG_DIGITS
    ):
        return [value]
    encoded = (
        value if isinstance(dtype, StringType) else F.to_json(F.struct(value))
    ).cast("binary")
    digest = F.sha2(F.concat(F.lit(salt.encode()), encoded), 256).cast("binary")
    tail = F.when(F.length(encoded) > 16, digest).otherwise(F.substring(encoded, 9, 8))
    return [F.length(encoded), F.substring(encoded, 1, 8), tail]


def differing_columns(before: Column, after: Column, names: list[str]) -> Column:
    """Return the sorted names of the fields that differ between two structs, using null-safe comparison."""
    return F.array_compact(
        F.array(
            *(
                F.when(~before[name].eqNullSafe(after[name]), name)
                for name in sorted(names)
            )
        )
    )


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each inserted, updated or deleted row in full, with its ``action`` and, for updates, ``changed_columns``.

    A null or duplicate key in ``after`` raises an error.
    """
    row = F.struct(*after.columns)
    validated_row = _invalid_key_error(
        key, F.count("*").over(Window.partitionBy(key))
    ).otherwise(row)
    old, new = F.col("_old"), F.col("_new")
    joined = after.select(key, validated_row.alias("_new")).join(
        before.select(key, row.alias("_old")), key, "full"
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = F.when(
        action == "updated", differing_columns(old, new, after.columns)
    ).otherwise(F.array())
    changes = joined.filter(~old.eqNullSafe(new)).select(
        F.coalesce(new, old), action, changed_columns
    )
    return changes.toDF("row", "action", "changed_columns").select(
        "row.*", "action", "changed_columns"
    )


def rows_as_inserts(df: DataFrame, key: str) -> DataFrame:
    """Return the ``diff_rows`` result against an empty table. Keys are validated eagerly, and only they are shuffled."""
    aggregate_by(
        df, [key], is_sound=_invalid_key_error(key, F.count("*")).otherwise(True)
    ).agg(F.bool_and("is_sound")).collect()
    return df.withColumns(
        {
            "action": F.lit("inserted"),
            "changed_columns": F.array().cast("array<string>"),
        }
    )


def _invalid_key_error(key: str, rows_per_key: Column) -> Column:
    null_check = F.when(F.isnull(key), F.raise_error(f"Null in the key {key}"))
    return null_check.when(rows_per_key > 1, duplicate_key_error([key]))
