"""Source mixing to target weights using hierarchical token budgets.

Documents are grouped into a tree, for example by domain, language and source. A node's capacity is the number of tokens
its leaves can supply in the allowed epochs. The token budget is allocated top-down by weight, and a child's shortfall
is redistributed to its siblings. A shortfall reaches a parent's siblings only once the whole parent is exhausted. Each
leaf then samples a prefix of its epochs, with a separate seeded shuffle for each epoch.

Budgets are computed on aggregates. To find a prefix's cutoff, the shuffled order is divided into ranges and only the
range containing the cutoff is sorted, so even a leaf with a third of all rows is never processed by a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmart.llm.columns import int_divide
from campusmart.llm.rows import AliasedColumns, SaltedRows
from campusmart.operators.aggregates import aggregate_by
from campusmart.operators.joins import join_many_to_one
from campusmart.session import get_shuffle_partitions
from campusmart.sources.scratch import save


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that identifies its nodes, and their weights relative to their siblings.

    A key of ``weights`` is either a node's value or, to set a weight under one parent only, the tuple of all values
    from the top level down. Other nodes, including the null node, use ``default``. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, path: Sequence[str]) -> Column:
        """Return the weight of the node identified by the columns in ``path``."""
        values = [F.col(name).cast("string") for name in path]
        by_path = [
            F.when(F.array(*values) == F.lit(list(k)), w)
            for k, w in self.weights.items()
            if type(k) is tuple
        ]
        by_value = [
            F.when(values[-1] == k, w)
            for k, w in self.weights.items()
            if type(k) is not tuple
        ]
        return F.coalesce(*by_path, *by_value, F.lit(self.default)).cast("double")


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture configuration. The budget is ``tokens`` if set, otherwise ``corpus_share`` times the input's token count.

    If both are ``None``, only overrepresented nodes are downsampled: each top-level node's capacity per unit of weight
    is capped at the token-weighted mean of that ratio, and the budget is the sum of the capped capacities. Input that
    already matches the weights is taken in full. Because the mean is token-weighted, a small node cannot limit the
    others, which make up its shortfall: for any input, at least three quarters of the total capacity is used.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    corpus_share: float | None = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or (self.corpus_share or 0) < 0
            or (self.tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch and a budget that is not negative"
            )

    @property
    def path(self) -> list[str]:
        """The internal column names for the levels."""
        return [f"_level_{depth}" for depth in range(len(self.levels))]


def leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per leaf with its level columns, ``available`` tokens and allocated token ``budget``."""
    leaves = aggregate_by(
        _with_hierarchy_columns(AliasedColumns(docs), config),
        config.path,
        available=F.sum("_tokens"),
    )
    level_columns = (
        F.col(name).alias(level.column)
        for name, level in zip(config.path, config.levels, strict=True)
    )
    return _with_budgets(leaves, config).select(*level_columns, "available", "budget")


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Sample the mixture, returning each document once per zero-based ``epoch`` in which it is selected.

    ``docs`` must have ``doc_id``, ``n_tokens`` and the level columns. It is scanned four times, so materialise it
    first. Adds ``epoch``, ``draw`` (the seeded sort key within a leaf and epoch) and ``tokens_taken``. The latter is
    less than ``n_tokens`` only for the document at a leaf's cutoff, and sums to exactly the leaf's budget. A budget
    above the total capacity selects every document ``max_epochs`` times.

    Null in a level column is treated as a regular node. Rows with a null or non-positive token count, such as empty
    texts, are dropped. Rows in a leaf with the same id, including null, share a sort key and are selected or skipped
    together, which can exceed the budget. A very long document gets no special handling and may use its leaf's whole
    budget. Existing columns with an output column's name are overwritten and all others are preserved. Empty input
    returns an empty result.
    """
    aliased = AliasedColumns(docs)
    leaf_key = config.path
    by_leaf = SaltedRows(
        _with_hierarchy_columns(aliased, config), leaf_key, spread_by=aliased["doc_id"]
    )
    budgets = _with_budgets(by_leaf.groups(available=F.sum("_tokens")), config)
    epoch_columns = {
        "_epochs": int_divide(F.col("budget"), F.col("available")),
        "_rest": F.col("budget") % F.col("available"),
    }
    leaves = save(budgets.withColumns(epoch_columns), "leaf-budgets").rows

    def sort_key(epoch_column: str) -> Column:
        return F.xxhash64(F.lit(config.seed), epoch_column, aliased["doc_id"])

    cutoffs = _find_sampling_cutoffs(
        by_leaf.join(leaves.filter(F.col("_rest") > 0)).withColumn(
            "draw", sort_key("_epochs")
        ),
        leaf_key,
    )
    rows = by_leaf.join(
        save(join_many_to_one(leaves, cutoffs, leaf_key, "left"), "leaf-prefixes").rows
    )
    epoch_rows = rows.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "_epochs"))
    ).withColumn("draw", sort_key("epoch"))
    is_before_cutoff = (F.col("epoch") < F.col("_epochs")) | (
        F.col("draw") < F.col("_last_draw")
    )
    is_at_cutoff = F.col("draw") == F.col("_last_draw")
    tokens_taken = F.when(is_before_cutoff, F.col("_tokens")).otherwise(
        F.least("_tokens", "_last_tokens")
    )
    return aliased.restore(
        epoch_rows.filter(is_before_cutoff | is_at_cutoff),
        "epoch",
        "draw",
        tokens_taken=tokens_taken,
    )


def mixture_report(
    docs: DataFrame, mixed: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the available, target (by weight) and sampled token counts for each top-level node."""
    top_level, zero = config.levels[0], F.lit(0)
    available = docs.filter(F.col("n_tokens") > 0).select(
        top_level.column, F.col("n_tokens"), zero.alias("tokens_taken")
    )
    combined = available.union(mixed.select(top_level.column, zero, "tokens_taken"))
    totals = aggregate_by(
        combined,
        [top_level.column],
        available_tokens=F.sum("n_tokens"),
        taken_tokens=F.sum("tokens_taken"),
    )
    nodes = totals.withColumn("weight", top_level.weight_of([top_level.column]))
    tokens_per_weight = nodes.agg(
        F.try_divide(F.sum("taken_tokens"), F.sum("weight"))
    ).scalar()
    target = (
        F.round(F.col("weight") * tokens_per_weight).cast("long").alias("target_tokens")
    )
    return nodes.select(top_level.column, "available_tokens", target, "taken_tokens")


def _with_hierarchy_columns(
    aliased: AliasedColumns, config: MixtureConfig
) -> DataFrame:
    level_columns = {
        name: aliased[level.column]
        for name, level in zip(config.path, config.levels, strict=True)
    }
    return aliased.rows.withColumns(
        level_columns | {"_tokens": aliased["n_tokens"].cast("long")}
    ).filter(F.col("_tokens") > 0)


def _with_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's ``budget``, dropping leaves with a weight of 0 anywhere on their path."""
    all_leaves = save(leaves, "leaves").rows
    path = config.path
    weights = [
        level.weight_of(path[: depth + 1]) for depth, level in enumerate(config.levels)
    ]
    leaves = all_leaves.filter(F.array_min(F.array(*weights)) > 0)
    if config.tokens is None and config.corpus_share is None:
        nodes = aggregate_by(
            leaves,
            path[:1],
            capacity=(F.sum("available") * config.max_epochs).cast("double"),
        )
        mean_ratio = nodes.agg(
            F.sum(F.col("capacity") ** 2 / weights[0]) / F.sum("capacity")
        ).scalar()
        token_counts = nodes.select(
            F.least("capacity", mean_ratio * weights[0]).alias("taken")
        )
        budget_expr = F.sum("taken")
    else:
        token_counts = all_leaves
        budget_expr = (
            F.sum("available") * config.corpus_share
            if config.tokens is None
            else F.lit(config.tokens)
        )
    total_budget = token_counts.agg(F.round(budget_expr).cast("long")).scalar()

    parents = None
    for depth, weight in enumerate(weights):
        nodes = aggregate_by(
            leaves, path[: depth + 1], capacity=F.sum("available") * config.max_epochs
        )
        nodes = (
            join_many_to_one(nodes, parents, path[:depth])
            if depth
            else nodes.withColumn("budget", total_budget)
        )
        parents = _allocate_sibling_budgets(
            nodes.withColumn("weight", weight), path[:depth], path[depth]
        )
    return join_many_to_one(leaves, parents, path)


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_key: Sequence[str], node_column: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children by water-filling to a common level of tokens per weight.

    Siblings saturate in order of capacity per weight. For each, compute the level that would result if exactly the
    preceding siblings were saturated; the maximum of these is the true level. Rounding cumulative sums keeps the total
    exact.
    """
    asc_window = Window.partitionBy(*parent_key).orderBy(
        F.col("capacity") / F.col("weight"), node_column
    )
    running_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = Window.partitionBy(*parent_key).orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc(node_column)
    )

    remaining_budget = F.col("budget") - (
        F.sum("capacity").over(running_window) - F.col("capacity")
    )
    levels = nodes.withColumn(
        "level", remaining_budget / F.sum("weight").over(desc_window)
    )
    shares = levels.withColumn(
        "share", F.least("capacity", F.max("level").over(full_window) * F.col("weight"))
    )
    totals = shares.withColumn(
        "total", F.round(F.sum("share").over(running_window)).cast("long")
    )
    budget = F.least(
        "capacity", F.col("total") - F.lag("total", default=0).over(asc_window)
    )
    return totals.select(*parent_key, node_column, budget.alias("budget"))


def _find_sampling_cutoffs(rows: DataFrame, leaf_key: Sequence[str]) -> DataFrame:
    """Return the ``_last_draw`` within each leaf's first ``_rest`` tokens, and the ``_last_tokens`` taken from it."""

    def find_cutoff_group(df: DataFrame, order_column: str) -> DataFrame:
        group_sizes = aggregate_by(
            df, [*leaf_key, "_rest", order_column], _tokens=F.sum("_tokens")
        )
        preceding_tokens = F.sum("_tokens").over(
            Window.partitionBy(*leaf_key).orderBy(order_column)
        ) - F.col("_tokens")
        remainders = group_sizes.withColumn("_rest", F.col("_rest") - preceding_tokens)
        return remainders.filter(F.col("_rest").between(1, F.col("_tokens"))).select(
            *leaf_key, order_column, "_rest"
        )

    slice_bits = get_shuffle_partitions(rows.sparkSession).bit_length()
    sliced = rows.withColumn("_slice", F.shiftright("draw", 64 - slice_bits))
    cutoff_slices = join_many_to_one(
        sliced.drop("_rest"), find_cutoff_group(sliced, "_slice"), [*leaf_key, "_slice"]
    )
    return find_cutoff_group(cutoff_slices, "draw").toDF(
        *leaf_key, "_last_draw", "_last_tokens"
    )
