"""Route many small records between logical nodes, batched into packets that stay large at any node count.

With one row per record, Spark's row overhead would far exceed the payload. One row per sender-receiver pair is no
better with millions of each, as every row holds a single record again. Packets therefore go through a butterfly
network: each hop resolves one digit of the destination id, and a node sends at most ``fan_out`` packets per hop.
"""

from dataclasses import dataclass
from itertools import count, pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from campusmart.llm.arrays import splitmix64, run_start_mask
from campusmart.session import get_shuffle_partitions

PACKET_SCHEMA = "node int, parcel binary"

FAN_OUT = 4096


@dataclass(frozen=True)
class Router:
    """Routes records with schema ``columns`` to the node id in their ``to`` column, which must be below ``nodes``."""

    columns: pa.Schema
    nodes: int
    tasks: int
    fan_out: int = FAN_OUT

    @classmethod
    def sized(cls, spark: SparkSession, schema: pa.Schema, min_nodes: int) -> Self:
        """Create a router with at least ``min_nodes`` nodes and the same number of nodes per shuffle partition."""
        n_partitions = get_shuffle_partitions(spark)
        return cls(
            schema, n_partitions * max(1, ceil(min_nodes / n_partitions)), n_partitions
        )

    @property
    def strides(self) -> list[int]:
        """The number of nodes that one destination's records are spread over after each hop. The last stride is 1."""
        n_hops = next(
            n_hops for n_hops in count(1) if self.fan_out**n_hops >= self.nodes
        )
        base = next(
            base
            for base in count(int(self.nodes ** (1 / n_hops)))
            if base**n_hops >= self.nodes
        )
        return [base**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def node_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes to node ids by splitting the hash space into equal ranges."""
        return ((hashes >> 32) * self.nodes >> 32).astype(np.int32)

    def node_for(self, key: int) -> int:
        """Hash an arbitrary integer to a node id, for senders that are not nodes themselves."""
        return int(
            self.node_of(splitmix64(np.array([key], np.int64).view(np.uint64)))[0]
        )

    def send(self, sender: int, **values: np.ndarray | pa.Array) -> pa.Table:
        """Serialise a node's records into ``PACKET_SCHEMA`` rows. Sender ids should be evenly distributed."""
        return self._pack(pa.table(values, self.columns), sender, self.strides[0])

    def deliver(self, packets_df: DataFrame) -> GroupedData:
        """Forward packets through the remaining hops and group them by destination ``node``."""
        for stride in self.strides[1:]:
            packets_df = self._relayed(packets_df, stride)
        return self.by_node(packets_df)

    def by_node(self, df: DataFrame) -> GroupedData:
        """Group rows by ``node``, distributing the nodes evenly across partitions."""
        return df.repartitionById(self.tasks, "node").groupBy("node")

    def receive(self, packets: pa.Table) -> pa.Table:
        """Deserialise a node's packets into a table of records."""
        batches = (
            pa.ipc.read_record_batch(payload, self.columns)
            for payload in packets["parcel"].to_pylist()
        )
        return pa.Table.from_batches(batches, self.columns).combine_chunks()

    def _relayed(self, packets_df: DataFrame, stride: int) -> DataFrame:
        def repack(node_packets: pa.Table) -> pa.Table:
            return self._pack(
                self.receive(node_packets), node_packets["node"][0].as_py(), stride
            )

        return self.by_node(packets_df).applyInArrow(repack, PACKET_SCHEMA)

    def _pack(self, records: pa.Table, sender: int, stride: int) -> pa.Table:
        next_hops = records["to"].to_numpy() // stride * stride + sender % stride
        order = np.argsort(next_hops, kind="stable")
        starts = np.flatnonzero(run_start_mask(next_hops[order]))
        sorted_batches = records.take(order).combine_chunks().to_batches()
        payloads = [
            sorted_batches[0][start:stop].serialize().to_pybytes()
            for start, stop in pairwise([*starts, len(order)])
        ]
        return pa.table(
            {
                "node": pa.array(next_hops[order[starts]], pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )
