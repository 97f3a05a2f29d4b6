"""NumPy helpers for processing Arrow batches inside Spark tasks.

Variable-length lists are stored as a flat array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Process texts in slices of about this size so the arrays fit in the CPU cache.
SLICE_BYTES = 256 * 1024

# The odd constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers, wrapping on overflow. Empty lists sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below ``budget``."""
    split_points = run_bounds(sizes_to_bounds(sizes)[:-1] // budget).tolist()
    return (slice(start, stop) for start, stop in pairwise(split_points))


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the stable sort indices and the group offsets in sorted order."""
    order = np.argsort(keys, kind="stable")
    offsets = run_bounds(keys[order])
    return keys[order[offsets[:-1]]], order, offsets


def rebatch_columns(
    batches: Iterable[Sequence[np.ndarray]], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Merge consecutive batches to reach ``min_rows``. The last may be smaller; none is empty."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch[0])
        if num_rows >= min_rows:
            merged = [*map(np.concatenate, zip(*pending))]
            pending = []
            num_rows = 0
            yield merged
    if num_rows:
        yield [*map(np.concatenate, zip(*pending))]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


def to_arrow_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column, viewing uint64 as int64 because Spark has no unsigned type."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, bytes and offsets for about ``SLICE_BYTES`` of whole texts at a time."""
    data, offsets = flatten_bytes(texts)
    for rows in slice_by_budget(np.diff(offsets), SLICE_BYTES):
        slice_offsets = offsets[rows.start : rows.stop + 1]
        yield rows, data[
            slice_offsets[0] : slice_offsets[-1]
        ], slice_offsets - slice_offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    return mix64(
        (first.view(np.uint64) + np.uint64(1)) * _GOLDEN_RATIO_64
        + second.view(np.uint64)
    )


def hash_windows(hashes: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Extend sliding-window hashes from ``span`` to ``width`` positions by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    block_counts = (sizes + 7) >> 3
    block_offsets = ranges(0, block_counts) << 3
    remaining = np.repeat(sizes, block_counts) - block_offsets
    blocks = uint64_windows(data)[np.repeat(starts, block_counts) + block_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return list_sums(
        hash_pairs(remaining, mix64(blocks)), sizes_to_bounds(block_counts)
    )


def token_spans(
    offsets: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token starts and sizes. A token is a run of one nonzero byte class within a text."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_indices]
    return starts, boundaries[token_indices + 1] - starts


def hash_tokens(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the offsets that group them by text."""
    starts, sizes = token_spans(offsets, byte_classes)
    return hash_spans(data, starts, sizes), np.searchsorted(starts, offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | (
        ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(0x20)
    )
