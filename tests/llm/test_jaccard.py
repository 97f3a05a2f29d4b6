from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from logweir.llm import sparse_product
from logweir.llm.corpus import read_documents
from logweir.llm.jaccard import drop_near_copies, find_near_copies
from logweir.llm.queries import near_copies
from logweir.llm.sparse_product import Incidence, count_overlaps
from tests.compare import tuples
from tests.llm.made_up import (
    documents,
    replace_random_words,
    id_order,
    edge_case_rows,
    generate_text,
)


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force(rows: list[tuple], shingle_size: int, threshold: Fraction) -> Counter:
    """Compute the expected ``find_near_copies`` output by comparing all pairs."""
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    components = [{index} for index in range(len(rows))]
    degrees = Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b):
            degrees.update((i, j))
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged

    def get_min_doc_id(indices) -> int | None:
        return min((rows[index][0] for index in indices), key=id_order)

    exact_matches = [
        [j for j, b in enumerate(shingle_sets) if a == b] if a else [i]
        for i, a in enumerate(shingle_sets)
    ]
    return Counter(
        (
            row[0],
            len(shingle_sets[i]),
            get_min_doc_id(components[i]),
            degrees[i],
            get_min_doc_id(exact_matches[i]),
        )
        for i, row in enumerate(rows)
    )


def overlapping_texts() -> list[str]:
    """Generate a near-duplicate cluster, shared-prefix texts, a sliding-window chain and very short texts."""
    rng = Random(2)
    base = generate_text(rng, 120)
    prefix = generate_text(rng, 60)
    words = [f"w{n}" for n in range(400)]
    texts = [
        *(replace_random_words(rng, base, rng.randrange(4)) for _ in range(150)),
        *(prefix + generate_text(rng, rng.randrange(30)) for _ in range(60)),
        *(" ".join(words[start : start + 60]) for start in range(0, 300, 5)),
        *("one two", "ONE\tTwo ", "one two three", "É", "é"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(sparse_product, "BLOCK_ENTRIES", 2**13)


@pytest.fixture
def visit_counts(monkeypatch):
    """Record how many rows each sparse product sends to other blocks."""
    counts = []
    original_product = sparse_product._product

    def product_spy(matrix, visits, *args, **kwargs):
        counts.append(visits.count())
        return original_product(matrix, visits, *args, **kwargs)

    monkeypatch.setattr(sparse_product, "_product", product_spy)
    return counts


def test_near_duplicates_match_brute_force_when_cluster_spans_many_blocks(
    spark, small_blocks
):
    rows = [*enumerate(overlapping_texts()), *edge_case_rows()]
    actual = tuples(find_near_copies(documents(spark, rows)))
    assert Counter(actual) == brute_force(rows, 5, Fraction(4, 5))


def test_dedup_finds_edges_missed_by_initial_probes(spark, small_blocks, visit_counts):
    rows = list(enumerate(overlapping_texts()))
    deduped_rows = tuples(drop_near_copies(documents(spark, rows)).select("doc_id"))
    assert sorted(deduped_rows) == sorted(
        {row[2:3] for row in brute_force(rows, 5, Fraction(4, 5))}
    )
    assert visit_counts[-1] > 0


def test_dense_cluster_dedup_sends_fewer_cross_block_rows_than_input_rows(
    spark, small_blocks, visit_counts
):
    rng = Random(3)
    base = generate_text(rng, 150)
    rows = [(doc_id, f"{base} copy{doc_id}") for doc_id in range(1200)]
    assert tuples(drop_near_copies(documents(spark, rows)).select("doc_id")) == [(0,)]
    assert 0 < sum(visit_counts) < len(rows)


def test_near_duplicate_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = tuples(read_documents(spark, sample_dir).select("doc_id", "text"))
    assert Counter(tuples(near_copies(spark, sample_dir))) == brute_force(
        rows, 4, Fraction(17, 20)
    )


def test_dedup_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(shingle_count + 4))

    rows = [
        (5, make_text("a", 100)),
        (6, make_text("a", 80)),
        (None, make_text("a", 99)),
    ]
    rows += [(7, make_text("b", 100)), (8, make_text("b", 79)), (8, make_text("b", 79))]
    docs = documents(spark, [*rows, (1, None), (2, ""), (3, "")])
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[0] for row in tuples(deduped_df)) == [1, 2, 3, 5, 7, 8]


@pytest.mark.parametrize("operator", [find_near_copies, drop_near_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert tuples(operator(documents(spark, []))) == []


@pytest.mark.parametrize("density", [0.0, 0.02, 0.6])
def test_sparse_product_matches_dense_product(density):
    rng = np.random.default_rng(1)
    left, right = (rng.random((num_rows, 2500)) < density for num_rows in (40, 70))
    operands = (Incidence(*np.nonzero(matrix), len(matrix)) for matrix in (left, right))
    assert (count_overlaps(*operands, 2500) == left.astype(int) @ right.T).all()
