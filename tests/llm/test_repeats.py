import re
from collections import Counter
from hashlib import sha256
from itertools import compress
from random import Random

import pytest

from logweir.llm import repeats, sole_hashes, suffix_sort
from logweir.llm.corpus import read_documents
from logweir.llm.queries import repeated_passages
from logweir.llm.repeats import remove_repeats
from tests.compare import tuples
from tests.llm.made_up import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's id, removed spans and retained bytes by counting every sliding window."""
    texts = [(row[1] or "").encode() for row in rows]
    window_hashes = [
        [hash(t[i : i + width]) for i in range(len(t) - width + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for row, text, doc_hashes in zip(rows, texts, window_hashes):
        keep_mask = bytearray(b"\x01" * len(text))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                keep_mask[i : i + width] = bytes(width)
        spans = tuple(match.span() for match in re.finditer(b"\x00+", keep_mask))
        results.append((row[0], spans, bytes(compress(text, keep_mask))))
    return results


def edge_case_texts(width: int) -> list[str]:
    rng = Random(5)

    def rand_str(length: int) -> str:
        return "".join(rng.choices("abcdefgh", k=length))

    passage = rand_str(3 * width)
    base = generate_text(rng, 300)
    split_text = rand_str(width + 20)
    borderline = [rand_str(width + delta) for delta in (-1, 0, 1) for _ in range(20)]
    return [
        *(
            sep.join([rand_str(30), text, rand_str(30)])
            for text in borderline
            for sep in "<>"
        ),
        *(
            rand_str(n) + passage[n : n + width + n % 9] + rand_str(n % 5)
            for n in range(0, 150, 2)
        ),
        *(replace_random_words(rng, base, edits) for edits in (0, 0, 1, 5, 20, 40)),
        *(
            rand_str(9) + unit * count
            for unit in ("z", "xy", "it ")
            for count in (21, 32, 64, 65)
        ),
        "q" * width,
        "r" * (width + 1),
        "".join(rng.choices(["ab" * 5, "ab" * 4 + "b"], k=200)),
        *(split_text[:40], split_text[40:], split_text),
        *(prefix + passage[::-1] for prefix in "éè"),
    ]


def test_repeat_removal_is_byte_exact(spark, monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_PER_SEGMENT", 700)
    monkeypatch.setattr(suffix_sort, "ITEMS_PER_BUCKET", 2000)
    monkeypatch.setattr(sole_hashes, "ENTRIES_PER_BUCKET", 5000)
    rows = [*enumerate(edge_case_texts(64)), *edge_case_rows()]
    actual = [
        (doc_id, tuple((span["start"], span["stop"]) for span in spans), retained)
        for doc_id, spans, retained in tuples(
            remove_repeats(documents(spark, rows), min_bytes=64)
        )
    ]
    assert Counter(actual) == Counter(brute_force(rows, 64))


def test_sample_report_matches_brute_force(spark, sample_dir):
    rows = tuples(read_documents(spark, sample_dir).select("doc_id", "text"))
    expected = []
    for doc_id, spans, retained in brute_force(rows, 400):
        removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(retained) + removed,
                removed,
                len(spans),
                sha256(retained).hexdigest(),
            )
        )
    assert sorted(tuples(repeated_passages(spark, sample_dir))) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert tuples(remove_repeats(documents(spark, []))) == []


def test_rejects_min_bytes_below_lower_bound(spark):
    with pytest.raises(ValueError, match="32 bytes"):
        remove_repeats(documents(spark, []), min_bytes=8)
