import os
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, count

from logweir.llm.corpus import read_labels
from logweir.llm.labelled import Sample, sample_labelled_docs
from logweir.llm.quality import (
    FtrlSettings,
    fit_quality,
    train_ftrl,
    filter_by_quality_score,
)
from logweir.llm.queries import quality_scores, toxicity_scores, training_labels
from logweir.llm.toxicity import fit_toxicity, train_and_calibrate
from tests.compare import evaluate, frame, tuples
from tests.llm.made_up import documents, edge_case_rows, generate_text
from tests.plan_text import physical_plan

LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

# Synthetic placeholders for toxic terms.
TOXIC_WORDS = ["grumblax", "snorf", "blatherwick"]


def make_sample(good_texts: list[str], bad_texts: list[str], bad_label: int) -> Sample:
    pairs = [(text, 1 - bad_label) for text in good_texts] + [
        (text, bad_label) for text in bad_texts
    ]
    Random(1).shuffle(pairs)
    texts, labels = zip(*pairs)
    return Sample(pa.array(texts), np.array(labels))


@pytest.mark.parametrize(
    "job, label, least_recall",
    [(quality_scores, "quality", 0.98), (toxicity_scores, "toxic", 0.85)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, job, label, least_recall
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = job(spark, data_dir)
    assert "Exchange" not in physical_plan(scores_df)
    held_out_df = scores_df.where("held_out").join(
        read_labels(spark, data_dir), "doc_id"
    )
    is_correct = (col("predicted") == col(label)).cast("int")
    recalls = tuples(held_out_df.groupBy(label).agg(avg(is_correct), count("*")))
    minority, majority = sorted(recalls, key=lambda row: row[2])
    assert minority[1] >= least_recall and majority[1] >= 0.99


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    ids = [row[0] for row in tuples(training_labels(spark, sample_dir))]
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(spark, fit):
    docs = documents(spark, edge_case_rows())
    labels = [
        (9001, 0, 0),
        (9005, 1, 1),
        (9005, 0, 0),
        (None, 1, 1),
        (9007, None, 7),
        (1, 1, 1),
    ]
    scores = tuples(
        docs.select("text", fit(docs, frame(spark, labels, LABEL_SCHEMA)).score("text"))
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    text_score_pairs = {(text or "", score) for text, score in scores}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_model_fit_on_empty_input_returns_neutral_scores(spark, fit):
    empty_df = documents(spark, [])
    model = fit(empty_df, frame(spark, [], LABEL_SCHEMA))
    assert tuples(empty_df.select(model.score("text"))) == []
    assert evaluate(spark, model.score("value"), ["any text", None]) == {
        "any text": 0.5,
        None: 0.5,
    }


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    docs = documents(spark, [(doc_id, f"{doc_id:050}") for doc_id in range(300)])
    labels = frame(spark, [(doc_id, 1, 0) for doc_id in range(300)], LABEL_SCHEMA)
    row_limited = sample_labelled_docs(
        docs, labels, "quality", max_rows=40, max_bytes=10**6
    ).texts.to_pylist()
    byte_limited = sample_labelled_docs(
        docs, labels, "quality", max_rows=40, max_bytes=1020
    ).texts.to_pylist()
    assert len(row_limited) == 40 and byte_limited == row_limited[:20]


def test_filter_drops_repetitive_unseen_text_and_l1_sparsifies_weights(spark):
    rng = Random(4)
    repetitive_texts = [
        (generate_text(rng, 1).strip(".\n ") + " ") * 60 for _ in range(40)
    ]
    sample = make_sample(
        [generate_text(rng, 80) for _ in range(160)], repetitive_texts, bad_label=0
    )
    model = train_ftrl(sample, FtrlSettings())
    docs = documents(spark, [(1, generate_text(rng, 300)), (2, "unheard " * 99)])
    assert tuples(filter_by_quality_score(docs, model, 0.3)) == tuples(
        docs.where("doc_id = 1")
    )
    assert (
        len(model.features) < len(train_ftrl(sample, FtrlSettings(l1=0)).features) / 2
    )


def test_detects_toxic_passage_at_end_of_long_text(spark):
    rng = Random(5)

    def generate_toxic_text() -> str:
        return "".join(
            f"{generate_text(rng, 20)}{rng.choice(TOXIC_WORDS)} " for _ in range(5)
        )

    non_toxic = [generate_text(rng, 100) for _ in range(300)]
    toxic = [generate_toxic_text() for _ in range(50)]
    model = train_and_calibrate(make_sample(non_toxic, toxic, bad_label=1))
    assert all(model.dictionaries)
    long_text = generate_text(rng, 30_000)
    expected = {
        long_text: False,
        long_text + generate_toxic_text(): True,
        generate_toxic_text().upper(): True,
    }
    assert evaluate(spark, model.score("value") >= 0.5, expected) == expected
