"""Sharding by vector bin packing, balancing bytes, words and rows at the same time.

Rows with identical text form a group that is assigned to one shard. Groups are assigned largest
first, each to the shard that maximises the dot product of the group's sizes and the remaining
capacity (Panigrahy et al., 2011). This heuristic is sequential, so a bounded number of the largest
groups is packed first. The rest are hash-partitioned into parallel lanes, each of which fills an
equal share of the remaining capacity. A group is split only if it both has many rows and exceeds a
shard's capacity. Shard assignment does not shuffle any text.

Null texts are treated as empty. Duplicate rows and rows with a null id each get their own slot.
Ties are broken by hash, so the result depends only on the input rows. A text larger than a shard
puts its shard over capacity. If there are fewer groups than shards, some shards stay empty. Other
columns are ignored, and empty input produces an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from logweir.llm.corpus import row_key, stored
from logweir.llm.expressions import null_to_empty, word_count
from logweir.operators.ordered import total, with_preceding
from logweir.operators.skew import salted_join

# Weight of an imbalance in each dimension, measured relative to that dimension's total.
BALANCE_WEIGHTS = {"size": 3.0, "n_words": 1.0, "count": 0.5}

GROUPS_PER_LANE = 50_000
LARGE_GROUPS_PER_SHARD = 100

# A group of up to this many rows is never split.
MAX_UNSPLIT_GROUP_ROWS = 1_000

_PARTS_PER_SHARD = 32
_SLOT_PIECE_BITS = 8
_GROUP_KEYS = ["content", "part"]


def place(items: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Greedily assign each item to a bin, in order. Both arrays have one column per dimension."""
    remaining = capacities.copy()
    bins = np.empty(len(items), np.int32)
    for i, item in enumerate(items):
        bins[i] = best_bin = (remaining @ item).argmax()
        remaining[best_bin] -= item
    return bins


def assign_shards(docs: DataFrame, shards: int, row_overhead: int = 16) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``n_words``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's length in UTF-8 bytes plus ``row_overhead``. Within a shard, slots are
    numbered consecutively from 0 in pseudorandom order.
    """
    columns = ["row_key.doc_id", "size", "n_words", "text_crc32", "shard", "slot"]
    return _compute_shard_assignments(docs, shards, row_overhead).select(*columns)


def write_shards(
    docs: DataFrame, path: str, shards: int, row_overhead: int = 16
) -> None:
    """Write the rows to a new Parquet directory, partitioned by ``shard`` and sorted by ``slot``.

    A large shard is written by multiple tasks, with its files in ``slot`` order. Existing
    ``shard`` and ``slot`` columns are replaced.
    """
    rows = docs.select(row_key(docs).alias("row_key"), struct("*").alias("doc"))
    assigned = rows.dropDuplicates(["row_key"]).join(
        _compute_shard_assignments(docs, shards, row_overhead), "row_key"
    )
    pruned = assigned.withColumn("doc", col("doc").dropFields("shard", "slot"))
    partitioned = pruned.select("doc.*", "shard", "slot").repartitionByRange(
        "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_shard_assignments(
    docs: DataFrame, shards: int, row_overhead: int
) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = null_to_empty("text")
    rows = stored(
        docs.select(
            row_key(docs).alias("row_key"),
            (octet_length(text).cast("bigint") + row_overhead).alias("size"),
            word_count(text).alias("n_words"),
            lit(1).alias("count"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(text, 256)).alias("content"),
        )
    )
    capacity = (
        np.array([max(value or 0, 1) for value in rows.agg(*_sum_dimensions()).first()])
        / shards
    )
    group_members = _with_parts(rows, capacity)
    groups = stored(group_members.groupBy(*_GROUP_KEYS).agg(*_sum_dimensions()))
    group_shards = _pack_groups(groups, shards, capacity)
    assigned = salted_join(
        group_members, group_shards, _GROUP_KEYS, ["row_key"], sizes=groups
    )

    row_hash = xxhash64("row_key")
    columns = ["row_key", "size", "n_words", "text_crc32", "shard"]
    with_sort_key = stored(
        assigned.select(
            *columns, struct(row_hash.alias("lot"), "row_key").alias("place")
        )
    )
    range_bucket = shiftright("place.lot", 64 - _SLOT_PIECE_BITS)
    return with_preceding(
        with_sort_key, ["shard"], "place", range_bucket, slot=total(lit(1))
    )


def _sum_dimensions() -> list[Column]:
    return [F.sum(name).alias(name) for name in BALANCE_WEIGHTS]


def _shards_required(capacity: np.ndarray) -> Column:
    """Return the number of shards a group would fill in its dominant dimension."""
    return greatest(
        *(col(name) / limit for name, limit in zip(BALANCE_WEIGHTS, capacity.tolist()))
    )


def _with_parts(rows: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Add ``part``, a salt that splits oversized groups and is 0 for all other rows."""
    required_shards = _shards_required(capacity)
    groups = rows.groupBy("content").agg(*_sum_dimensions())
    oversized = groups.where(
        (required_shards > 1) & (col("count") > MAX_UNSPLIT_GROUP_ROWS)
    )
    part_count = ceil(required_shards * _PARTS_PER_SHARD).alias("parts")
    # Safe to broadcast: in each dimension, there are fewer oversized groups than shards.
    parts = broadcast(oversized.select("content", part_count))
    part = zeroifnull(pmod(xxhash64("row_key"), "parts"))
    return rows.join(parts, "content", "left").withColumn("part", part).drop("parts")


def _pack_groups(groups: DataFrame, shards: int, capacity: np.ndarray) -> DataFrame:
    """Assign each group to a ``shard``, packing the largest groups first."""
    remaining = np.tile(capacity, (shards, 1))
    by_size = groups.orderBy(_shards_required(capacity).desc(), *_GROUP_KEYS)
    large_groups = stored(
        _pack_lanes(
            by_size.limit(shards * LARGE_GROUPS_PER_SHARD), 1, remaining, capacity
        )
    )
    for shard, *load in large_groups.groupBy("shard").agg(*_sum_dimensions()).collect():
        remaining[shard] -= load

    small_groups = groups.join(
        broadcast(large_groups.select(*_GROUP_KEYS)), _GROUP_KEYS, "left_anti"
    )
    lanes = 1 + groups.count() // max(GROUPS_PER_LANE, shards * LARGE_GROUPS_PER_SHARD)
    return large_groups.unionByName(
        _pack_lanes(small_groups, lanes, remaining, capacity)
    ).select(*_GROUP_KEYS, "shard")


def _pack_lanes(
    groups: DataFrame, lanes: int, remaining: np.ndarray, capacity: np.ndarray
) -> DataFrame:
    """Add ``shard``. Each lane gets an equal share of ``remaining`` and its own tie-break order."""
    scale = np.array(list(BALANCE_WEIGHTS.values())) / capacity

    def pack_lane(key: tuple, lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by(
            [(name, "ascending") for name in _GROUP_KEYS]
        )
        items = (
            np.column_stack([lane[name].to_numpy() for name in BALANCE_WEIGHTS]) * scale
        )
        largest_first = np.argsort(-np.linalg.norm(items, axis=1), kind="stable")
        shard_order = np.random.default_rng(key[0].as_py()).permutation(len(remaining))
        bins = place(items[largest_first], remaining[shard_order] * scale / lanes)
        return lane.take(largest_first).append_column(
            "shard", pa.array(shard_order[bins], pa.int32())
        )

    with_lane = groups.withColumn("lane", pmod(xxhash64(*_GROUP_KEYS), lit(lanes)))
    return with_lane.groupBy("lane").applyInArrow(
        pack_lane, f"{groups.schema.toDDL()}, shard INT"
    )
