from itertools import pairwise, takewhile
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from logweir.llm import suffix_sort
from logweir.llm.corpus import stored
from logweir.llm.suffix_sort import longest_matches, suffix_ranks, unpack_array
from tests.compare import frame, tuples


def sample_sequences() -> dict[int, list[int]]:
    """Return small-alphabet inputs: all length remainders, periodic runs, duplicates, max uint64."""
    rng = Random(3)
    alphabet = [0, 1, 2, 2**64 - 1]
    random_seqs = {
        n: rng.choices(alphabet, [1, 9, 9, 2], k=n) for n in (1, 2, 3, 700, 701)
    }
    return random_seqs | {
        10: [1] * 300,
        11: [1, 2] * 101,
        12: [2, 1, 1, 2, 2, 0] * 80,
        13: random_seqs[700],
    }


def suffixes(depth: int) -> dict[tuple[int, int], tuple]:
    return {
        (block, offset): tuple(takewhile(bool, symbols[offset : offset + depth]))
        for block, symbols in sample_sequences().items()
        for offset in range(len(symbols))
    }


def unpack_by_position(df) -> dict[tuple[int, int], int]:
    return {
        (block, offset): value
        for block, packed in tuples(df)
        for offset, value in enumerate(unpack_array(packed).tolist())
    }


@pytest.fixture
def blocks(spark, monkeypatch):
    monkeypatch.setattr(suffix_sort, "ITEMS_PER_BUCKET", 40)
    rows = [
        (block, np.array(seq, np.uint64).tobytes())
        for block, seq in sample_sequences().items()
    ]
    return stored(frame(spark, rows, "block BIGINT, symbols BINARY"))


def test_suffix_ranks_are_distinct_and_in_lexicographic_order(blocks):
    ranks = unpack_by_position(suffix_ranks(blocks, depth=27))
    expected = suffixes(27)
    assert len(set(ranks.values())) == len(expected)
    assert [expected[pos] for pos in sorted(ranks, key=ranks.get)] == sorted(
        expected.values()
    )


def test_longest_matches_are_found_across_buckets(blocks):
    prefixes = suffixes(8)
    expected = dict.fromkeys(prefixes, 0)
    for pair in pairwise(sorted(prefixes, key=prefixes.get)):
        lcp_length = len(commonprefix([prefixes[pos] for pos in pair]))
        expected |= {pos: max(expected[pos], lcp_length) for pos in pair}
    assert unpack_by_position(longest_matches(blocks, depth=8)) == expected
