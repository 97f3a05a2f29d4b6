"""Content-defined chunking of bytes into phrases, so long repeats become short symbol sequences.

A cut point is placed at the 8-byte n-gram with the smallest hash among every ``gap`` consecutive
n-grams (the minimizer). Cut points inside a window therefore depend only on that window. Its first
cut point is called its anchor, and the phrases from there to its last cut point form its core.
Equal windows have equal cores.
"""

from typing import NamedTuple

import numpy as np

from logweir.llm import arrays

GRAM_BYTES = 8

_POSITION_MASK = np.uint64(2**26 - 1)
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class WindowGeometry(NamedTuple):
    """Chunking sizes derived from ``window``, the minimum length of a repeat."""

    window: int

    @property
    def gap(self) -> int:
        """Maximum distance between consecutive cut points."""
        return self.window // 4 - GRAM_BYTES // 2

    @property
    def context(self) -> int:
        """Number of bytes that determine one cut point."""
        return self.gap + GRAM_BYTES - 1

    @property
    def shortest_core(self) -> int:
        return self.window - self.context - self.gap + 1


def split_into_phrases(
    data: np.ndarray, bounds: np.ndarray, geometry: WindowGeometry
) -> tuple[np.ndarray, ...]:
    """Return phrase hashes, sizes and per-text bounds. Texts must be at least one window long.

    Each hash is non-zero and covers the phrase plus the n-gram at its closing cut point.
    """
    positions = np.arange(len(data), dtype=np.uint64)
    minimizers, span = (
        arrays.uint64_windows(data) * _ODD_MULTIPLIER & ~_POSITION_MASK | positions,
        1,
    )
    while span < geometry.gap:
        step = min(span, geometry.gap - span)
        minimizers, span = (
            np.minimum(minimizers[:-step], minimizers[step:]),
            span + step,
        )

    def locate_minimizers(starts: np.ndarray) -> np.ndarray:
        return (minimizers[starts] & _POSITION_MASK).astype(np.int64)

    candidate_cuts = locate_minimizers(arrays.run_bounds(minimizers)[:-1])
    first_indices = np.searchsorted(candidate_cuts, locate_minimizers(bounds[:-1]))
    last_indices = np.searchsorted(
        candidate_cuts, locate_minimizers(bounds[1:] - geometry.context)
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[
        candidate_cuts[arrays.ranges(first_indices, last_indices + 1 - first_indices)]
    ] = is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)

    phrase_bounds = np.searchsorted(cuts, bounds)
    ends = np.minimum(
        cuts[1:] + GRAM_BYTES, bounds[1:][arrays.parent_indices(phrase_bounds)]
    )
    hashes = arrays.hash_spans(data, cuts[:-1], ends - cuts[:-1]) | np.uint64(1)
    return hashes, np.diff(cuts).astype(np.int32), phrase_bounds


def find_candidate_runs(
    hashes: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, geometry: WindowGeometry
) -> tuple[np.ndarray, ...]:
    """Return the runs of non-zero hashes long enough to contain a core, each terminated by a 0.

    Also returns each symbol's text index, its offset in that text and the text's last window start.
    """
    text_indices = arrays.parent_indices(bounds)
    offsets = arrays.sizes_to_bounds(sizes)
    runs = arrays.run_bounds(2 * text_indices + (hashes != 0))
    is_candidate = (hashes[runs[:-1]] != 0) & (
        np.diff(offsets[runs]) >= geometry.shortest_core
    )
    run_starts = runs[:-1][is_candidate]
    counts = np.diff(runs)[is_candidate] + 1
    phrase_indices = arrays.ranges(run_starts, counts)
    text_indices = np.repeat(text_indices[run_starts], counts)
    symbols = hashes.take(phrase_indices, mode="clip")
    symbols[np.cumsum(counts) - 1] = 0
    starts = offsets[bounds[text_indices]]
    ends = offsets[bounds[text_indices + 1]]
    return (
        symbols,
        text_indices,
        offsets[phrase_indices] - starts,
        ends - starts - geometry.window,
    )


def classify_windows(
    symbols: np.ndarray,
    locations: np.ndarray,
    match_lengths: np.ndarray,
    max_depth: int,
    geometry: WindowGeometry,
) -> tuple[dict, dict]:
    """Classify windows as confirmed or candidate repeats using each suffix's longest match.

    Both results hold ``start`` to ``stop`` ranges of window offsets. The first holds confirmed
    repeats. The second holds candidates whose core repeats; ``is_open`` flags those that would
    remove additional bytes. Windows that could be equal have the same ``seed``.
    """
    segments, offsets, last_windows = locations
    # Space the segments far apart on a single axis so they can all be processed at once.
    base_offsets = arrays.parent_indices(arrays.run_bounds(segments)) << 32
    cuts = base_offsets + offsets
    match_ends = cuts[np.arange(len(cuts)) + match_lengths]

    is_confirmed = match_ends - cuts >= geometry.window
    span_starts = cuts[is_confirmed]
    span_ends = np.maximum.accumulate(match_ends[is_confirmed])
    is_new_span = span_starts > np.append(-1, span_ends[:-1])
    span_starts = span_starts[is_new_span]
    span_ends = span_ends[np.roll(is_new_span, -1)]
    first_indices = np.flatnonzero(is_confirmed)[is_new_span]
    confirmed = {
        "segment": segments[first_indices],
        "start": offsets[first_indices],
        "stop": span_ends - base_offsets[first_indices] - geometry.window + 1,
    }

    starts = np.maximum(offsets - geometry.gap + 1, 0)
    core_limits = np.where(
        match_lengths < max_depth,
        match_ends - base_offsets - geometry.window + geometry.context,
        offsets,
    )
    stops = np.minimum.reduce([offsets, last_windows, core_limits]) + 1
    covered_ends = np.append(-1, span_ends)[
        np.searchsorted(span_starts, base_offsets + starts, "right")
    ]
    is_open = covered_ends < base_offsets + stops - 1 + geometry.window
    seed_length = -(-geometry.shortest_core // geometry.gap)
    seeds = arrays.hash_windows(np.pad(symbols, (0, seed_length - 1)), seed_length)

    # Periodic text produces long runs of the same seed; merge each run into one range.
    candidates = np.flatnonzero(starts < stops)
    runs = arrays.run_bounds(arrays.hash_pairs(segments, seeds)[candidates])[:-1]
    return confirmed, {
        "segment": segments[candidates[runs]],
        "start": np.minimum.reduceat(starts[candidates], runs),
        "stop": np.maximum.reduceat(stops[candidates], runs),
        "seed": seeds[candidates[runs]].view(np.int64),
        "is_open": np.logical_or.reduceat(is_open[candidates], runs),
    }
