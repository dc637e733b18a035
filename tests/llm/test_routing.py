"""Records are routed to their destination node in few packets, and a hot key is salted across all shuffle partitions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campusmart.llm.routing import FAN_OUT, PACKET_SCHEMA, Router
from campusmart.llm.rows import SaltedRows, add_library_to_worker_path
from tests.support import collect_sorted_tuples

RECORD_SCHEMA = pa.schema({"to": pa.int32(), "sent_by": pa.int64()})


@pytest.mark.parametrize(("fan_out", "hops"), [(50, 1), (8, 2), (4, 3)])
def test_each_record_is_delivered_to_its_node_exactly_once(spark, fan_out, hops):
    router = Router(RECORD_SCHEMA, nodes=50, tasks=4, fan_out=fan_out)

    def send(node_rows: pa.Table) -> pa.Table:
        sender = node_rows["node"][0].as_py()
        return router.send(sender, to=np.arange(50), sent_by=np.full(50, sender))

    def receive(packets: pa.Table) -> pa.Table:
        records = router.receive(packets)
        return records.append_column("at", pa.repeat(packets["node"][0], len(records)))

    add_library_to_worker_path(spark)
    sent_df = router.by_node(
        spark.range(50).selectExpr("int(id) AS node")
    ).applyInArrow(send, PACKET_SCHEMA)
    received_df = router.deliver(sent_df).applyInArrow(
        receive, "to int, sent_by long, at int"
    )
    assert len(router.strides) == hops
    assert collect_sorted_tuples(received_df) == [
        (node, sender, node) for node in range(50) for sender in range(50)
    ]


@pytest.mark.parametrize("corpus_bytes", [30e9, 1e12, 100e12])
def test_packets_per_shard_are_bounded_by_fan_out_at_any_corpus_size(corpus_bytes):
    router = Router(RECORD_SCHEMA, nodes=int(corpus_bytes) // (6 << 20), tasks=8000)
    receivers = np.random.default_rng(0).integers(router.nodes, size=900_000)
    assert len(router.send(7, to=receivers, sent_by=receivers)) <= FAN_OUT


def test_salt_count_scales_with_group_size_up_to_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 300)
    groups_df = SaltedRows(
        session.range(9001).withColumn("is_hot", F.col("id") > 0),
        ["is_hot"],
        spread_by="id",
    ).groups()
    assert collect_sorted_tuples(groups_df.select("is_hot", F.size("_salts"))) == [
        (False, 1),
        (True, 300),
    ]
