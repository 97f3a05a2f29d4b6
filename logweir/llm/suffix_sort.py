"""Distributed suffix sorting by difference cover modulo 3 (DC3; Kärkkäinen and Sanders, 2003).

1. The symbol triples at positions 1 and 2 modulo 3 (the sample) are sorted and assigned
   lexicographic names.
2. The names form a string of two thirds the original length. Recursively sorting its suffixes ranks
   the sampled suffixes.
3. The remaining suffixes are merged in. Any two positions are both in the sample after a shift of
   at most two, so two symbols and a rank decide every comparison.

The input is a materialized table of ``block`` (a unique id) and ``symbols`` (packed unsigned 64-bit
integers). A block holds one or more strings, and a suffix ends at the next 0. Suffixes are ordered
by their first ``depth`` symbols, so the recursion stops once a name covers that many. Each sort is
a sample sort with one task per bucket, and each step's result is materialized.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from logweir.llm.arrays import sizes_to_bounds, group_by_key, run_bounds
from logweir.llm.corpus import (
    group_by_bucket,
    choose_group_count,
    stored,
    compute_total,
)

ITEMS_PER_BUCKET = 200_000

# Limits the size of the sample collected to the driver and of the broadcast splitters.
MAX_BUCKETS = 2**16
_SAMPLES_PER_BUCKET = 16

# A rank is the bucket id followed by this many bits for the position within the bucket.
_POSITION_BITS = 40

# Suffixes are matrix columns with these rows: block id, index, three ranks, leading symbols.
_BLOCK, _INDEX, _RANKS, _SYMBOLS = 0, 1, 2, 5

# The shift that puts two positions both in the sample, indexed by their remainders modulo 3.
_STEPS_TO_SAMPLE = ((1, 1, 2), (1, 0, 0), (2, 0, 0))

_PAYLOAD_SCHEMA = "bucket BIGINT, block BIGINT, content BINARY"
_BLOCK_SCHEMA = "block BIGINT, symbols BINARY"

Measure = Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def suffix_ranks(blocks: DataFrame, depth: int) -> DataFrame:
    """Return packed ``ranks`` per ``block``: a unique number per suffix, rising in sort order."""

    def rank_bucket(
        bucket: int, suffixes: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _sort_suffixes(suffixes), _to_global_ranks(
            bucket, np.arange(suffixes.shape[1])
        )

    return _merge(blocks, depth, 2, rank_bucket).toDF("block", "ranks")


def longest_matches(blocks: DataFrame, depth: int) -> DataFrame:
    """Return packed ``matches`` per ``block``: each suffix's longest match with any other suffix.

    This is the larger of its longest common prefix (LCP) lengths with its two neighbours in sort
    order, capped at ``depth`` symbols.
    """

    def compute_match_lengths(
        bucket: int, local_suffixes: np.ndarray, splitters: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # The nearest splitters are suffixes too, so they can represent the adjacent buckets.
        nearest_splitters = splitters[:, max(bucket - 1, 0) : bucket + 2]
        is_local = (
            (nearest_splitters[:_RANKS, :, None] == local_suffixes[:_RANKS, None, :])
            .all(axis=0)
            .any(axis=1)
        )
        suffixes = _sort_suffixes(
            np.hstack([local_suffixes, nearest_splitters[:, ~is_local]])
        )
        lcp = np.zeros(suffixes.shape[1] + 1, np.uint64)
        is_matching = True
        for symbols in suffixes[_SYMBOLS : _SYMBOLS + depth]:
            is_matching = (
                is_matching & (symbols[1:] == symbols[:-1]) & (symbols[1:] != 0)
            )
            lcp[1:-1] += is_matching
        return suffixes, np.maximum(lcp[:-1], lcp[1:])

    return _merge(blocks, depth, max(depth, 2), compute_match_lengths).toDF(
        "block", "matches"
    )


def unpack_array(content: bytes) -> np.ndarray:
    """Decode a packed binary value as an array of unsigned 64-bit integers."""
    return np.frombuffer(content, np.uint64)


def _to_global_ranks(bucket: int, local_ranks: np.ndarray) -> np.ndarray:
    return ((bucket << _POSITION_BITS) + 1 + local_ranks).astype(np.uint64)


def _to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode each matrix column as an order-preserving byte string."""
    return np.ascontiguousarray(rows.T, ">u8").view(f"S{8 * len(rows)}").ravel()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _compute_splitters(
    blocks: DataFrame,
    extract_items: Callable[[dict], np.ndarray],
    height: int,
    sort_items: Callable[[np.ndarray], np.ndarray],
) -> Broadcast:
    """Sample and broadcast splitters that range-partition the items (matrix columns) evenly."""
    num_symbols = compute_total(blocks, octet_length("symbols")) // 8
    num_buckets = min(
        choose_group_count(blocks.sparkSession, num_symbols, ITEMS_PER_BUCKET),
        MAX_BUCKETS,
    )
    sample_fraction = num_buckets * _SAMPLES_PER_BUCKET / max(num_symbols, 1)

    def sample_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            items = extract_items(row)
            is_sampled = (
                np.random.default_rng(abs(row["block"])).random(items.shape[1])
                < sample_fraction
            )
            if is_sampled.any():
                yield pa.record_batch({"content": [items[:, is_sampled].tobytes()]})

    sample = sort_items(
        _concat_payloads(
            blocks.mapInArrow(sample_items, "content BINARY").toArrow(), height
        )
    )
    splitters = sample[:, _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
    return blocks.sparkSession.sparkContext.broadcast(splitters.copy())


def _concat_payloads(payloads: pa.Table, height: int) -> np.ndarray:
    matrices = (
        unpack_array(content.as_buffer()).reshape(height, -1)
        for content in payloads["content"]
    )
    return np.hstack([np.zeros((height, 0), np.uint64), *matrices])


def _build_payloads(
    buckets: ArrayLike, blocks: ArrayLike, items: np.ndarray, bounds: np.ndarray
) -> dict:
    """Serialize ranges of matrix columns into rows to shuffle between blocks and buckets."""
    contents = [items[:, start:stop].tobytes() for start, stop in pairwise(bounds)]
    buckets, blocks = (
        np.full(len(contents), ids, np.int64) for ids in (buckets, blocks)
    )
    return {"bucket": buckets, "block": blocks, "content": contents}


def _sample_triples(row: dict) -> np.ndarray:
    """Return the triples at positions 1 mod 3, then 2 mod 3. Zero padding terminates each half."""
    symbols = unpack_array(row["symbols"])
    aligned_length = -(-len(symbols) // 3) * 3
    padded = np.pad(symbols, (0, aligned_length + 2 - len(symbols)))
    return (
        np.concatenate([padded[1 : aligned_length + 1], padded[2 : aligned_length + 2]])
        .reshape(-1, 3)
        .T
    )


def _name_triples(blocks: DataFrame) -> DataFrame:
    """Map sampled triples to lexicographic names, deduplicating per block to avoid bucket skew."""
    splitters = _compute_splitters(
        blocks,
        _sample_triples,
        3,
        lambda triples: triples[:, _to_sort_keys(triples).argsort()],
    )

    def partition_triples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter_keys = _to_sort_keys(splitters.value)
        for row in _iter_rows(batches):
            triples = _sample_triples(row)
            distinct_keys, first_indices = np.unique(
                _to_sort_keys(triples), return_index=True
            )
            buckets = np.searchsorted(splitter_keys, distinct_keys)
            bounds = run_bounds(buckets)
            payloads = _build_payloads(
                buckets[bounds[:-1]], row["block"], triples[:, first_indices], bounds
            )
            yield pa.record_batch(payloads)

    def assign_names(payloads: pa.Table) -> pa.Table:
        bucket = payloads["bucket"][0].as_py()
        _, local_ranks = np.unique(
            _to_sort_keys(_concat_payloads(payloads, 3)), return_inverse=True
        )
        bounds = sizes_to_bounds(
            [content.as_buffer().size // 24 for content in payloads["content"]]
        )
        names = _to_global_ranks(bucket, local_ranks)[None]
        return pa.table(
            _build_payloads(bucket, payloads["block"].to_numpy(), names, bounds)
        )

    def reassemble_block(block: pa.Table, payloads: pa.Table) -> pa.Table:
        _, inverse_indices = np.unique(
            _to_sort_keys(_sample_triples(*block.to_pylist())), return_inverse=True
        )
        names = _concat_payloads(payloads.sort_by("bucket"), 1)[0]
        return pa.table(
            {"block": block["block"], "symbols": [names[inverse_indices].tobytes()]}
        )

    by_bucket = group_by_bucket(
        blocks.mapInArrow(partition_triples, _PAYLOAD_SCHEMA),
        splitters.value.shape[1] + 1,
    )
    named = by_bucket.applyInArrow(assign_names, _PAYLOAD_SCHEMA)
    by_block = blocks.groupBy("block").cogroup(named.groupBy("block"))
    return stored(by_block.applyInArrow(reassemble_block, _BLOCK_SCHEMA))


def _merge(
    blocks: DataFrame, depth: int, prefix_length: int, measure: Measure
) -> DataFrame:
    """Range-partition the suffixes, apply ``measure`` per bucket and return values by position."""
    blocks = blocks.select("block", "symbols")
    names = _name_triples(blocks)
    sample_ranks = names if depth <= 3 else suffix_ranks(names, -(-depth // 3))
    ranked = blocks.join(sample_ranks.toDF("block", "ranks"), "block", "left")
    height = _SYMBOLS + prefix_length
    splitters = _compute_splitters(
        ranked,
        lambda row: _build_suffix_matrix(row, prefix_length),
        height,
        _sort_suffixes,
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            suffixes = _build_suffix_matrix(row, prefix_length)
            buckets, order, bounds = group_by_key(
                _count_smaller(suffixes, splitters.value)
            )
            yield pa.record_batch(
                _build_payloads(buckets, row["block"], suffixes[:, order], bounds)
            )

    def measure_bucket(payloads: pa.Table) -> pa.Table:
        bucket = payloads["bucket"][0].as_py()
        suffixes, values = measure(
            bucket, _concat_payloads(payloads, height), splitters.value
        )
        block_ids, order, bounds = group_by_key(suffixes[_BLOCK])
        indexed_values = np.vstack([suffixes[_INDEX], values])[:, order]
        return pa.table(_build_payloads(bucket, block_ids, indexed_values, bounds))

    def reassemble_block(payloads: pa.Table) -> pa.Table:
        indices, values = _concat_payloads(payloads, 2)
        by_position = np.zeros(int(indices.max()) + 1, np.uint64)
        np.maximum.at(by_position, indices.astype(np.int64), values)
        return pa.table(
            {"block": payloads["block"][:1], "symbols": [by_position.tobytes()]}
        )

    by_bucket = group_by_bucket(
        ranked.mapInArrow(partition_suffixes, _PAYLOAD_SCHEMA),
        splitters.value.shape[1] + 1,
    )
    measured = by_bucket.applyInArrow(measure_bucket, _PAYLOAD_SCHEMA)
    return stored(
        measured.groupBy("block").applyInArrow(reassemble_block, _BLOCK_SCHEMA)
    )


def _build_suffix_matrix(row: dict, prefix_length: int) -> np.ndarray:
    """Build the matrix of a block's suffixes. Positions outside the sample have rank 0."""
    symbols = unpack_array(row["symbols"])
    sample_ranks = unpack_array(row["ranks"]).reshape(2, -1)
    size = len(symbols)
    ranks = np.pad(sample_ranks, ((1, 0), (0, 1))).T.ravel()
    padded = np.pad(symbols, (0, prefix_length))
    locations = np.array([np.full(size, row["block"]), np.arange(size)]).view(np.uint64)
    shifted_ranks = [ranks[shift:][:size] for shift in range(3)]
    return np.vstack(
        [
            locations,
            *shifted_ranks,
            *(padded[shift:][:size] for shift in range(prefix_length)),
        ]
    )


def _count_smaller(suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count the ``others`` that sort before each suffix, breaking ties by block id and index."""
    counts = np.zeros(suffixes.shape[1], np.int64)
    suffix_remainders = suffixes[_INDEX] % 3
    other_remainders = others[_INDEX] % 3
    for suffix_remainder, other_remainder in product(range(3), repeat=2):
        suffix_mask = suffix_remainders == suffix_remainder
        other_mask = other_remainders == other_remainder
        if suffix_mask.any() and other_mask.any():
            shift = _STEPS_TO_SAMPLE[suffix_remainder][other_remainder]
            key_rows = [
                *range(_SYMBOLS, _SYMBOLS + shift),
                _RANKS + shift,
                _BLOCK,
                _INDEX,
            ]
            other_keys = np.sort(_to_sort_keys(others[np.ix_(key_rows, other_mask)]))
            counts[suffix_mask] += np.searchsorted(
                other_keys, _to_sort_keys(suffixes[np.ix_(key_rows, suffix_mask)])
            )
    return counts


def _sort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Sort sampled suffixes by rank and unsampled ones by symbol and next rank, then merge them."""
    is_sampled = suffixes[_INDEX] % 3 != 0
    sampled = np.flatnonzero(is_sampled)
    unsampled = np.flatnonzero(~is_sampled)
    sampled = sampled[np.lexsort(suffixes[np.ix_([_INDEX, _BLOCK, _RANKS], sampled)])]
    unsampled = unsampled[
        np.lexsort(suffixes[np.ix_([_INDEX, _BLOCK, _RANKS + 1, _SYMBOLS], unsampled)])
    ]
    key_matrix = suffixes[: _SYMBOLS + 2]
    insert_positions = _count_smaller(key_matrix[:, unsampled], key_matrix[:, sampled])
    return suffixes[:, np.insert(sampled, insert_positions, unsampled)]
