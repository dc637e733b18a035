"""Slowly changing dimension (SCD) merges and keyed inserts.

A merge takes the existing dimension and ``loads``, which has one row per member and load, dated by ``LOAD_DATE``.
It returns the updated dimension and never deletes rows or reassigns surrogate keys. Merging several loads at once
gives the same result as merging them sequentially, but rewrites the dimension only once. Loads take effect in merge
order: a late-arriving row is applied even if it is dated before the member's existing data.

A merge has two steps, so that neither needs the whole dimension. ``plan`` compares the loads with the existing rows
for the same members. The plan can then be applied to any subset of the dimension that contains the changed members.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.operators.aggregates import first_per_key, aggregate_by
from campusmart.operators.joins import find_new_members
from campusmart.operators.key_filters import prefilter_by_keys
from campusmart.operators.ordering import duplicate_key_error, assign_row_numbers
from campusmart.sources.scratch import save

LOAD_DATE = "load_date"

# Audit column of a type 1 dimension: the date a member was first loaded.
FIRST_LOAD_DATE = "tgl_load_pertama"

# Validity columns of a type 2 dimension. The start date is inclusive and the end date is exclusive.
VALID_FROM = "tgl_efektif"
VALID_TO = "tgl_kadaluarsa"
IS_CURRENT = "is_current"
OPEN_END_DATE = date(9999, 12, 31)


def get_current_rows(dimension: DataFrame) -> DataFrame:
    """Return the current version of each member, or all rows if the dimension is not versioned."""
    return (
        dimension.filter(F.col(IS_CURRENT) == 1)
        if IS_CURRENT in dimension.columns
        else dimension
    )


def build_validity_columns(start: Column, next_start: Column) -> dict[str, Column]:
    """Build a version's validity columns. ``next_start`` is the next version's start, or null if there is none."""
    return {
        VALID_FROM: start,
        VALID_TO: F.coalesce(next_start, F.lit(OPEN_END_DATE)),
        IS_CURRENT: next_start.isNull().cast("int"),
    }


def get_max_surrogate_key(existing: DataFrame, surrogate: str) -> Column:
    """Return the maximum surrogate key as a scalar subquery, or 0 if none has been assigned."""
    return existing.agg(F.coalesce(F.max(surrogate), F.lit(0))).scalar()


def assign_surrogate_keys(
    df: DataFrame,
    max_key: Column | int,
    surrogate: str,
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys starting after ``max_key``, in ascending ``order_by`` order."""
    numbered = assign_row_numbers(df, order_by, surrogate, row_count=row_count)
    return numbered.withColumn(surrogate, F.col(surrogate) + max_key)


class MergePlan(NamedTuple):
    """The keys of the changed members and a function that applies the changes.

    The DataFrame passed to ``apply`` must include all existing rows for those members.
    """

    members: DataFrame
    apply: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SCDType1:
    """A type 1 dimension, with one row per member.

    Later loads update the columns in ``overwritten``, even with null, and other columns keep their initial value.
    If ``overwritten`` is None, all attributes are updated.
    """

    key: str
    surrogate: str
    overwritten: Sequence[str] | None = None

    def first_load(
        self,
        load: DataFrame,
        keys: DataFrame | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Build the dimension from its initial load. See ``assign_row_numbers`` for the optional arguments."""
        numbered = assign_row_numbers(load, [self.key], self.surrogate, keys, row_count)
        return numbered.withColumnRenamed(LOAD_DATE, FIRST_LOAD_DATE)

    def merge(self, existing: DataFrame, loads: DataFrame) -> DataFrame:
        """Upsert the loads into the dimension. Return ``existing`` itself if nothing changes."""
        merge_plan = self.plan(
            existing, loads, get_max_surrogate_key(existing, self.surrogate)
        )
        return merge_plan.apply(existing) if merge_plan else existing

    def plan(
        self, existing: DataFrame, loads: DataFrame, max_key: Column | int
    ) -> MergePlan | None:
        """Plan the inserts and updates, if any. ``existing`` must include all rows for the members in ``loads``."""
        attributes = [
            name for name in loads.columns if name not in (self.key, LOAD_DATE)
        ]
        update_cols = attributes if self.overwritten is None else self.overwritten
        is_unique_per_load = F.count("*") == F.size(F.collect_set(LOAD_DATE))
        aggs = {
            name: (F.max_by if name in update_cols else F.min_by)(name, LOAD_DATE)
            for name in attributes
        }
        aggs[FIRST_LOAD_DATE] = F.when(is_unique_per_load, F.min(LOAD_DATE)).otherwise(
            duplicate_key_error([self.key])
        )

        is_new = F.col(self.surrogate).isNull()
        current = existing.select(
            self.key, self.surrogate, F.struct(*update_cols).alias("_stored")
        )
        members = aggregate_by(loads, [self.key], **aggs).join(
            current, self.key, "left"
        )
        # Referencing the first load date forces the duplicate key check to run even for unchanged members.
        is_unchanged = F.isnotnull(FIRST_LOAD_DATE) & F.struct(*update_cols).eqNullSafe(
            F.col("_stored")
        )
        changed = save(
            members.filter(~is_unchanged).drop("_stored"),
            "changed-members",
            new=F.count_if(is_new),
        )
        if not changed.row_count:
            return None

        inserts = assign_surrogate_keys(
            changed.rows.filter(is_new),
            max_key,
            self.surrogate,
            [FIRST_LOAD_DATE, self.key],
            changed.totals["new"],
        )
        updates = changed.rows.filter(~is_new).select(
            self.key, F.struct(*update_cols).alias("_update")
        )
        has_update = F.col("_update").isNotNull()
        new_values = {
            name: F.when(has_update, F.col(f"_update.{name}")).otherwise(F.col(name))
            for name in update_cols
        }

        def apply_changes(df: DataFrame) -> DataFrame:
            return (
                df.join(updates, self.key, "left")
                .withColumns(new_values)
                .select(df.columns)
                .unionByName(inserts)
            )

        return MergePlan(changed.rows.select(self.key), apply_changes)


@dataclass(frozen=True)
class SCDType2:
    """A type 2 dimension, with one row per version of a member.

    A new member, or a change in a ``tracked`` column, inserts a version with all of that row's values and expires
    the previous version on the same date. Changes to untracked columns are only captured with the next version.
    """

    key: str
    surrogate: str
    tracked: Sequence[str]

    def first_load(
        self,
        load: DataFrame,
        keys: DataFrame | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Build the dimension from its initial load. See ``assign_row_numbers`` for the optional arguments."""
        numbered = assign_row_numbers(load, [self.key], self.surrogate, keys, row_count)
        return numbered.withColumns(
            build_validity_columns(F.col(LOAD_DATE), F.lit(None))
        ).drop(LOAD_DATE)

    def merge(self, existing: DataFrame, loads: DataFrame) -> DataFrame:
        """Merge the loads into the dimension. Return ``existing`` itself if there are no new versions."""
        merge_plan = self.plan(
            existing, loads, get_max_surrogate_key(existing, self.surrogate)
        )
        return merge_plan.apply(existing) if merge_plan else existing

    def plan(
        self, existing: DataFrame, loads: DataFrame, max_key: Column | int
    ) -> MergePlan | None:
        """Plan the versions to expire and insert, if any. ``existing`` must include all rows for the loaded members."""
        new_versions = save(self._opened_versions(existing, loads), "opened-versions")
        if not new_versions.row_count:
            return None

        order_by = [VALID_FROM, self.key]
        inserts = assign_surrogate_keys(
            new_versions.rows, max_key, self.surrogate, order_by, new_versions.row_count
        )
        expirations = aggregate_by(
            new_versions.rows, [self.key], _closed_on=F.min(VALID_FROM)
        )
        end_date = F.when(F.col(IS_CURRENT) == 1, F.col("_closed_on")).otherwise(
            F.col(VALID_TO)
        )

        def apply_changes(df: DataFrame) -> DataFrame:
            updated = df.join(expirations, self.key, "left").withColumns(
                build_validity_columns(F.col(VALID_FROM), end_date)
            )
            return updated.select(df.columns).unionByName(inserts)

        return MergePlan(new_versions.rows.select(self.key), apply_changes)

    def _opened_versions(self, existing: DataFrame, loads: DataFrame) -> DataFrame:
        tracked_values = F.struct(*self.tracked)
        current = get_current_rows(existing).select(
            self.key, tracked_values.alias("_stored")
        )
        joined = loads.join(current, self.key, "left")

        window = Window.partitionBy(self.key).orderBy(LOAD_DATE)
        is_duplicate = F.lag(LOAD_DATE).over(window) == F.col(LOAD_DATE)
        is_changed = ~tracked_values.eqNullSafe(
            F.coalesce(F.lag(tracked_values).over(window), "_stored")
        )
        is_new_version = F.when(
            is_duplicate, duplicate_key_error([self.key])
        ).otherwise(is_changed)
        new_versions = (
            joined.withColumn("_opens", is_new_version)
            .filter("_opens")
            .select(loads.columns)
        )
        return new_versions.withColumns(
            build_validity_columns(F.col(LOAD_DATE), F.lead(LOAD_DATE).over(window))
        ).drop(LOAD_DATE)


def insert_or_ignore(
    existing: DataFrame,
    incoming: DataFrame,
    key: str | None,
    required: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the incoming rows to append, dropping those with a null in any ``required`` column.

    If ``key`` is given, keep only the first row for each key that does not already exist. Only existing keys that
    pass a Bloom filter of the incoming keys are shuffled for the exact anti join.
    """
    valid_df = incoming.dropna(subset=list(required))
    if key is None:
        return valid_df
    # Force a sort-merge join: stored keys compress so well that Spark would otherwise broadcast millions of them.
    existing_keys = prefilter_by_keys(existing.select(key), valid_df, key).hint("merge")
    return find_new_members(
        first_per_key(valid_df, [key], order_by), existing_keys, key
    )
