import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from logweir.llm.exact_dedup import (
    MAX_CHUNK_CHARS,
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from logweir.llm.queries import exact_copies
from logweir.plain_sql import get_plain_sql
from tests.compare import assert_same_rows, evaluate, run_sql, tuples
from tests.llm.made_up import (
    documents,
    replace_random_words,
    id_order,
    edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    base = generate_text(rng, 5000)
    other = generate_text(rng, 900)
    texts = [
        base,
        base.replace(" ", "\t \n"),
        base + "x",
        " " + base,
        replace_random_words(rng, base, 1),
    ]
    texts += [
        base + other,
        other + base,
        other * 2,
        other * 3,
        "a b",
        "a b",
        "A b",
        "a\x0bb",
    ]
    return [*enumerate(texts + [other] * 200), *edge_case_rows()]


def brute_force(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: id_order(row[0])):
        ids_by_text[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "digests", [2**62, 2], ids=["distinct digests", "colliding digests"]
)
def test_exact_duplicates_match_brute_force(spark, rows, digests):
    actual_df = find_exact_duplicates(
        documents(spark, rows), lambda chunk: xxhash64(chunk) % digests
    )
    assert Counter(tuples(actual_df)) == brute_force(rows)


def test_dedup_keeps_one_unmodified_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduped_rows = tuples(drop_exact_duplicates(docs))
    assert set(deduped_rows) <= set(tuples(docs))
    assert Counter(row[0] for row in deduped_rows) == Counter(
        row[0] for row in brute_force(rows) if row[3]
    )


def test_chunks_are_size_bounded_and_stable_under_insertion(spark):
    text = generate_text(Random(2), 9000).replace("\n", " ")
    chunks_by_text = evaluate(
        spark,
        split_into_chunks("value"),
        [text, "new words " + text, "é" * 20_000, "." * 20_000],
    )
    for original, chunks in chunks_by_text.items():
        assert "".join(chunks) == original and max(map(len, chunks)) <= MAX_CHUNK_CHARS
    assert (
        len(chunks_by_text[text]) > 20
        and len(set(chunks_by_text[text]) - set(chunks_by_text["new words " + text]))
        <= 2
    )


def test_exact_duplicate_report_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        exact_copies(spark, sample_dir),
        run_sql(get_plain_sql(exact_copies), sample_dir),
    )


def test_empty_input_returns_no_rows(spark):
    assert tuples(find_exact_duplicates(documents(spark, []))) == []
