"""Near-duplicate classes: exact duplicates collapse into one node, then linked nodes form connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmart.llm.rows import SaltedRows
from campusmart.sources.scratch import save

CONTENT_HASH_COLUMNS = ["_content_a", "_content_b"]


def content_hash_columns(*values: Column | str) -> dict[str, Column]:
    """Return two independent hashes (128 bits in total) for grouping duplicates without shuffling their content."""
    return dict(
        zip(
            CONTENT_HASH_COLUMNS,
            (F.xxhash64(*values), F.xxhash64(F.lit(1), *values)),
            strict=True,
        )
    )


def materialize_with_node_ids(distinct_df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row and materialize the result to keep it stable. Input ids may repeat."""
    return save(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "nodes"
    ).rows


def with_class_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``class_id``: the minimum ``least_id`` in the node's ``component``, or its own if it has no component."""
    linked_nodes = save(
        components.join(nodes.select("node", "least_id"), "node"), "components"
    ).rows
    by_component = SaltedRows(linked_nodes, ["component"], spread_by="node")
    class_ids = by_component.join(
        by_component.groups(class_id=F.min("least_id"))
    ).select("node", "class_id")
    return nodes.join(class_ids, "node", "left").withColumn(
        "class_id", F.coalesce("class_id", "least_id")
    )
