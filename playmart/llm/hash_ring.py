"""Sharding by consistent hashing with virtual nodes and bounded loads.

Keys and the virtual nodes of all shards are hashed onto one ring. A key is assigned to the first
node clockwise whose shard is not full (Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with
Bounded Loads", 2018). No shard exceeds its capacity, and adding a shard or some rows reassigns few
existing rows.

Keys are inserted in ring order, so all keys between two adjacent nodes share a probe sequence and
their count alone determines their assignment. A single range sort of keys and nodes yields those
counts. Only the nodes are collected; rows are processed entirely with DataFrame functions.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playmart.functions.columns import ColumnOrName, floor_div
from playmart.llm.rows import pack_row, row_digest, unpack_row
from playmart.operators.serial import with_sequential_id
from playmart.sources.literals import create_literal_df

VIRTUAL_NODES = 256
# Capping the number of nodes bounds the amount of data collected and broadcast.
MAX_RING_NODES = 2**19

_RUN_TYPES = {
    "first": "bigint",
    "size": "bigint",
    "shard": "int",
    "first_slot": "bigint",
}


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: ColumnOrName = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's zero-based `shard` and its contiguous, zero-based `slot` within that shard.

    Total capacity is 1 + `slack` times the row count, split evenly across shards. With no slack,
    shard sizes differ by at most one; more slack reassigns fewer rows when rows or shards change.
    Null is treated as a regular key. Rows that share a key, including duplicates, each get a slot
    and may overflow into several shards, in an order determined by their values. Empty input
    returns an empty result.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring takes 1 to {MAX_RING_NODES} nodes and no negative slack"
        )
    spark = df.sparkSession
    owner = floor_div("id", virtual_nodes)
    replica = col("id") % virtual_nodes
    nodes_df = spark.range(num_shards * virtual_nodes, numPartitions=1).select(
        xxhash64(lit("node"), owner, replica).alias("position"), owner.alias("owner")
    )
    # The source partition ID lets the range sort split large groups of identical rows.
    keys_df = pack_row(
        df, position=xxhash64(key), tie=row_digest(df), origin=spark_partition_id()
    )
    ring_df = with_sequential_id(
        keys_df.unionByName(nodes_df, allowMissingColumns=True),
        "turn",
        start=0,
        order=["position", "owner", "tie", "origin"],
    )
    ring_nodes = sorted(
        ring_df.filter("owner IS NOT NULL").select("turn", "owner").collect()
    )
    ring_size = ring_df.count()
    base_capacity, remainder = divmod(
        math.ceil((ring_size - len(ring_nodes)) * (1 + slack)), num_shards
    )
    capacities = [base_capacity + (shard < remainder) for shard in range(num_shards)]
    runs_df = create_literal_df(
        spark, _allocate_shard_runs(ring_nodes, ring_size, capacities), _RUN_TYPES
    )

    # Bin the ring indices to turn the range join between keys and runs into an equi-join.
    bin_size = ring_size // len(ring_nodes)
    last_index = col("first") + col("size") - 1
    bins = explode(
        sequence(floor_div("first", bin_size), floor_div(last_index, bin_size))
    )
    assigned_df = (
        ring_df.withColumn("page", floor_div("turn", bin_size))
        .join(broadcast(runs_df.withColumn("page", bins)), "page")
        .filter(col("turn").between(col("first"), last_index))
        .withColumn("slot", col("first_slot") + col("turn") - col("first"))
    )
    return unpack_row(assigned_df, "shard", "slot")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet files of consecutive slots, partitioned by `shard`. `path` must not exist."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _allocate_shard_runs(
    ring_nodes: Sequence[tuple[int, int]], ring_size: int, capacities: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Split the ring indices between `ring_nodes` into runs, each assigned to one shard."""
    loads, start = [0] * len(capacities), 0
    # The keys after the last node wrap around to the first.
    for node_index, end in enumerate(
        [*(ring_index for ring_index, _ in ring_nodes), ring_size]
    ):
        while start < end:
            shard = ring_nodes[node_index % len(ring_nodes)][1]
            if size := min(end - start, capacities[shard] - loads[shard]):
                yield start, size, shard, loads[shard]
                loads[shard] += size
                start += size
            node_index += 1
        start = end + 1
