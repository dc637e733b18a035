"""Data quality checks for constraints that a database would enforce but files do not.

Each audit returns one row per check, including passing checks, starting with ``table_name``, ``column_name`` and
``rule``. There is one audit per constraint type, and ``audit_tables`` runs them all at once. ``with_rejection_reason``
flags the rows that a database would have rejected.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_columns, aggregate_by, union_all
from campusmart.operators.joins import flag_members, join_many_to_one

# Reasons for rejecting a row, in the order they are checked.
REJECTION_REASONS = ("not_null", "length", "range", "foreign_key", "unique")

_RULES_PER_MASK = 63

# A column's maximum length or inclusive value range.
type Limit = int | tuple[int, int]


class ConstraintViolation(ValueError):
    """Raised to prevent publishing data that violates a constraint."""


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. ``unique`` maps rule names to key columns; ``references`` maps columns to (table, column)."""

    required: Sequence[str] = ()
    limits: Mapping[str, Limit] = field(default_factory=dict)
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def row_rules(self) -> Iterator[tuple[str, str, Column]]:
        """Yield the column, rule name and violation condition of each row-level rule."""
        for column in self.required:
            yield column, "not_null", F.isnull(column)
        for column, limit in sorted(
            self.limits.items(), key=lambda item: isinstance(item[1], tuple)
        ):
            yield column, *_limit_violation(column, limit)


def _limit_violation(column: str, limit: Limit) -> tuple[str, Column]:
    if isinstance(limit, tuple):
        return "range", ~F.col(column).between(*limit)
    return "length", F.length(column) > limit


def _check_label_columns(table: str, column: str, rule: str) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
    ]


def audit_unique(
    df: DataFrame, table: str, columns: Sequence[str], rule: str = "unique"
) -> DataFrame:
    """Count duplicated key values (``violations``) and their ``surplus_rows``. Keys containing nulls are ignored."""
    duplicates = (
        df.select(*columns)
        .dropna()
        .groupBy(*columns)
        .count()
        .filter(F.col("count") > 1)
    )
    surplus = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    labels = _check_label_columns(table, ",".join(columns), rule)
    return duplicates.agg(
        *labels, F.count("*").alias("violations"), surplus.alias("surplus_rows")
    )


def audit_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column and the total ``rows_checked`` in a single scan."""
    rows_checked = F.count("*").alias("rows_checked")
    findings = (
        F.struct(
            *_check_label_columns(table, column, "not_null"),
            rows_checked,
            F.count_if(F.isnull(column)).alias("violations"),
        )
        for column in columns
    )
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def audit_foreign_keys(
    child: DataFrame, table: str, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Count rows whose non-null value is absent from the single-column ``parent_keys``, and the distinct ``missing_keys``.

    Child rows are aggregated by value before the join, so each distinct value is looked up only once.
    """
    key_counts = child.select(column).dropna().groupBy(column).count()
    orphans = key_counts.join(parent_keys.toDF(column), column, "left_anti")
    violations = F.coalesce(F.sum("count"), F.lit(0)).alias("violations")
    return orphans.agg(
        *_check_label_columns(table, column, "foreign_key"),
        violations,
        F.count("*").alias("missing_keys"),
    )


def audit_types(df: DataFrame, table: str, limits: Mapping[str, Limit]) -> DataFrame:
    """Count the rows that violate each column's length or range limit."""

    def build_finding(column: str, limit: Limit) -> Column:
        rule, is_violated = _limit_violation(column, limit)
        return F.struct(
            *_check_label_columns(table, column, rule),
            F.count_if(is_violated).alias("violations"),
        )

    findings = F.array(
        *(build_finding(column, limit) for column, limit in limits.items())
    )
    return df.agg(findings.alias("findings")).select(F.inline("findings"))


class _Check(NamedTuple):
    table_name: str
    column_name: str
    rule: str
    is_key: bool = False


def audit_tables(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> DataFrame:
    """Audit all constraints with one scan per table, producing the same violation counts as the individual audits.

    Each table is aggregated once, with grouping sets for its unique keys, foreign keys and row-level violations.
    Foreign key values are then matched against the parent keys from the same scans, so no parent table is read twice.
    ``surplus_rows`` is null except for unique keys, and ``missing_keys`` is null except for foreign keys.
    """
    checks: list[_Check] = []
    targets = sorted(
        {
            target
            for table_constraints in constraints.values()
            for target in table_constraints.references.values()
        }
    )
    table_names = dict.fromkeys([*constraints, *(table for table, _ in targets)])
    candidates = union_all(
        _find_candidate_violations(
            tables[name], name, constraints.get(name, Constraints()), targets, checks
        )
        for name in table_names
    )
    has_parent_key = F.bool_or(F.isnull("check")).over(
        Window.partitionBy("target", "value")
    )
    violations = (
        candidates.withColumn("provided", has_parent_key)
        .filter("NOT provided")
        .selectExpr("check", "1L AS n", "rows")
    )
    zero_counts = violations.sparkSession.range(0, len(checks), 1, 1).selectExpr(
        "int(id)", "0L", "0L"
    )
    counts = aggregate_columns(
        violations.union(zero_counts), ["check"], {"n": F.sum, "rows": F.sum}
    )
    labels = (
        F.get(F.lit(list(values)), "check").alias(name)
        for name, *values in zip(_Check._fields, *checks, strict=True)
    )
    return counts.select(*labels, "n", "rows").selectExpr(
        *_Check._fields[:3],
        "if(is_key, n, rows) AS violations",
        "if(is_key, rows - n, NULL) AS surplus_rows",
        "if(rule = 'foreign_key', n, NULL) AS missing_keys",
    )


def _find_candidate_violations(
    df: DataFrame,
    table: str,
    constraints: Constraints,
    targets: Sequence[tuple[str, str]],
    checks: list[_Check],
) -> DataFrame:
    """Return each ``value`` that fails a ``check`` or must match a ``target`` key, with its count in ``rows``.

    Keys of this table that foreign keys reference are also returned, with a null ``check``. Appends to ``checks``.
    """
    grouping_sets: dict[tuple[str, ...], list[str]] = defaultdict(list)

    def register(
        columns: Sequence[str],
        condition: str,
        check: _Check | None,
        target: tuple | None = None,
    ) -> None:
        indices = len(checks) if check else "NULL", (
            targets.index(target) if target else "NULL"
        )
        all_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
        grouping_sets[tuple(sorted(columns))].append(
            f"({all_not_null} AND {condition}, int({indices[0]}), int({indices[1]}))"
        )
        checks.extend(filter(None, [check]))

    for rule, columns in constraints.unique.items():
        register(
            columns, "rows > 1", _Check(table, ",".join(columns), rule, is_key=True)
        )
    for column, target in constraints.references.items():
        register([column], "true", _Check(table, column, "foreign_key"), target)
    for target in targets:
        if target[0] == table:
            register(target[1:], "true", None, target)
    for mask_index, rules in enumerate(
        batched(constraints.row_rules(), _RULES_PER_MASK)
    ):
        mask, bits = f"_broken_{mask_index}", []
        for bit, (column, rule, is_violated) in enumerate(rules):
            register([mask], f"getbit({mask}, {bit}) = 1", _Check(table, column, rule))
            bits.append(F.when(is_violated, 1 << bit).otherwise(0).cast("long"))
        df = df.withColumn(mask, sum(bits))

    group_columns = list(
        dict.fromkeys(column for columns in grouping_sets for column in columns)
    )
    groups = df.groupingSets(list(grouping_sets), *group_columns).agg(
        F.grouping_id().alias("_set"), F.count("*").alias("rows")
    )
    cases = []
    for columns, entries in grouping_sets.items():
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(group_columns))
            if column not in columns
        )
        cases.append(f"WHEN {grouping_id} THEN array({', '.join(entries)})")
    candidates = groups.selectExpr(
        f"inline(CASE _set {' '.join(cases)} END) AS (applies, check, target)",
        f"concat_ws(',', {', '.join(f'string(`{column}`)' for column in group_columns)}) AS value",
        "rows",
    )
    return candidates.filter("applies").drop("applies")


def raise_on_violations(findings: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if any audit check failed, with one message line per failed check."""
    failed_checks = findings.filter(F.col("violations") > 0).select(
        "table_name", "column_name", "rule", "violations"
    )
    if lines := [
        "{}.{} breaks {} {} times".format(*finding)
        for finding in sorted(failed_checks.collect())
    ]:
        raise ConstraintViolation("\n".join(lines))


def with_rejection_reason(
    df: DataFrame,
    constraints: Constraints,
    parents: Mapping[str, DataFrame],
    order_by: str,
) -> DataFrame:
    """Add a ``reason`` column with the first of ``REJECTION_REASONS`` that applies, or null for valid rows.

    Foreign keys are checked against ``parents``. Among otherwise valid rows with the same unique key, the first by
    ``order_by`` is accepted. Multiple unique keys are checked sequentially.
    """
    reasons = [
        F.when(is_violated, rule) for _, rule, is_violated in constraints.row_rules()
    ]
    flagged = df
    for column, (parent, key) in constraints.references.items():
        flagged = flag_members(
            flagged, parents[parent].select(key).toDF(column), column, f"_has_{column}"
        )
        reasons.append(
            F.when(F.isnotnull(column) & ~F.col(f"_has_{column}"), "foreign_key")
        )
    validated = flagged.select(
        *df.columns, F.coalesce(*reasons, F.lit(None).cast("string")).alias("reason")
    )
    for columns in constraints.unique.values():
        valid_rows = validated.filter(F.isnull("reason")).dropna(subset=list(columns))
        duplicates = aggregate_by(
            valid_rows, columns, _first=F.min(order_by), _rows=F.count("*")
        ).filter(F.col("_rows") > 1)
        reason = F.coalesce(
            "reason", F.when(F.col(order_by) > F.col("_first"), "unique")
        )
        validated = join_many_to_one(validated, duplicates, columns, "left").select(
            *df.columns, reason.alias("reason")
        )
    return validated
