from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from logweir.llm.fingerprints import (
    RETRY_WIDTHS,
    SKETCH_WIDTH,
    fingerprint,
    filter_paragraphs_by_digest,
    parse_fingerprint,
    sketch,
    with_sketch_difference,
)
from tests.compare import frame, tuples
from tests.llm.made_up import edge_case_rows, generate_text
from tests.llm.plain_paragraphs import paragraph_set
from tests.plan_text import physical_plan


def numbered_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


SINGLE_LINE_TEXT = generate_text(Random(4), 2000).replace("\n", " ")

PAIRS = [
    *(
        (numbered_paragraphs(0, 5000), numbered_paragraphs(shift, 5000 + shift))
        for shift in (0, 3, 80, 1000)
    ),
    (numbered_paragraphs(0, 9000), numbered_paragraphs(9000, 15_000)),
    *(
        (numbered_paragraphs(0, count), numbered_paragraphs(count // 2, 2 * count))
        for count in range(60)
    ),
    ("a\nb\n\nb", " b\r\na"),
    (SINGLE_LINE_TEXT, f"{SINGLE_LINE_TEXT[:5000]} inserted {SINGLE_LINE_TEXT[5000:]}"),
    ("😀" * 600 + "。" + "é" * 256 + "!?", "😀" * 512),
    *(
        (text, other)
        for _, text, _ in edge_case_rows()
        for other in (text, None, "one")
    ),
]


@pytest.fixture(scope="module")
def sketched(spark):
    pairs_df = frame(spark, PAIRS, "old STRING, new STRING").withColumn(
        "difference", lit("clash")
    )
    return pairs_df.withColumns(
        {"before": sketch("old"), "after": sketch("new"), "cells": lit(1)}
    )


def test_peeling_recovers_exactly_the_differing_paragraphs(sketched):
    diff_df = with_sketch_difference(sketched, "before", "after").select(
        *("old", "new", "difference.likeness", "difference.width"),
        filter_paragraphs_by_digest("old", "difference.removed").alias("removed"),
        filter_paragraphs_by_digest("new", "difference.added").alias("added"),
    )
    assert "Python" not in physical_plan(diff_df)
    actual = tuples(diff_df)
    assert Counter(row[:2] for row in actual) == Counter(PAIRS)
    assert {row[3] for row in actual} == {SKETCH_WIDTH, *RETRY_WIDTHS}
    for *texts, similarity, _, removed, added in actual:
        old, new = map(paragraph_set, texts)
        assert (set(removed), set(added)) == (old - new, new - old)
        assert similarity == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )


def test_edit_in_single_line_text_produces_localized_diff(sketched):
    diff_df = with_sketch_difference(
        sketched.where(col("old") == SINGLE_LINE_TEXT), "before", "after"
    )
    added_col = filter_paragraphs_by_digest("new", "difference.added").alias("added")
    [(similarity, added_paragraphs)] = tuples(
        diff_df.select("difference.likeness", added_col)
    )
    assert 0.8 < similarity < 1
    assert "inserted" in "".join(added_paragraphs)


def test_fingerprints_are_size_bounded_and_unique_per_paragraph_set(sketched):
    rows = tuples(
        sketched.select("old", fingerprint(col("before")).alias("fingerprint"))
    )
    pairs = {(paragraph_set(text), serialized) for text, serialized in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert max(len(serialized) for _, serialized in pairs) < 2000


def test_parsed_fingerprints_resolve_small_diffs_and_return_null_for_large_diffs(
    sketched,
):
    parsed_columns = {
        name: parse_fingerprint(fingerprint(col(name))) for name in ("before", "after")
    }
    parsed_df = sketched.where(col("old") == numbered_paragraphs(0, 5000)).withColumns(
        parsed_columns
    )
    actual = tuples(
        with_sketch_difference(parsed_df, "before", "after").select(
            "difference.likeness"
        )
    )
    assert Counter(actual) == {(1.0,): 1, (4997 / 5003,): 1, (None,): 2}


def test_empty_input_returns_no_rows(sketched):
    assert tuples(with_sketch_difference(sketched.limit(0), "before", "after")) == []
