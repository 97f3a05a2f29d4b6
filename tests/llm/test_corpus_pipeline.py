from random import Random

import pytest

import corpus_pipeline
from logweir.llm.corpus import stored
from tests.compare import frame, tuples
from tests.llm.made_up import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)


def write_corpus(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    frame(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input corpus followed by the output of each pipeline stage.

    IDs 0-99 are clean, the 100s low quality, the 200s exact duplicates and the 300s near duplicates.
    """
    rng = Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(100)]
    texts = dict(enumerate(clean_texts))
    texts |= {100 + n: generate_text(rng, 80).replace(" ", "$$$ ") for n in range(30)}
    texts |= {200 + n: clean_texts[n].replace(" ", "  ") for n in range(10)}
    texts |= {300 + n: replace_random_words(rng, clean_texts[n], 2) for n in range(10)}
    rows = [
        (doc_id, text, ["web", "books"][doc_id % 2]) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(20, 120)]
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows + edge_case_rows(), labels
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    return results


def test_each_filter_stage_drops_only_its_target_documents(outputs):
    ids = [{row[0] for row in tuples(df) if row[0] in range(400)} for df in outputs[:4]]
    dropped_ids = [sorted(before - after) for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [
        list(range(100, 130)),
        list(range(200, 210)),
        list(range(300, 310)),
    ]


def test_all_stages_except_last_preserve_input_schema(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_mixing_preserves_word_count_and_all_rows_are_tokenized(outputs):
    *_, unmixed, mixed, encoded = map(tuples, outputs)
    before, after = (
        sum(len((r[1] or "").encode().split()) for r in rows)
        for rows in (unmixed, mixed)
    )
    assert after == pytest.approx(before, abs=3) and len(mixed) != len(unmixed)
    assert len(encoded) == len(mixed)
    assert all(
        len(ids) == token_count > 0 and is_lossless
        for *_, ids, token_count, is_lossless in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []
    )
