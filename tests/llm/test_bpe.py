import os
from array import array
from hashlib import sha256
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from logweir.llm import bpe
from logweir.llm.bpe import SPLIT_PATTERN, Encoder, Tokenizer, read_ranks
from logweir.llm.corpus import read_documents
from logweir.llm.queries import RANK_FILE, load_tokenizer, token_round_trip
from tests.compare import evaluate, tuples
from tests.llm.made_up import documents, edge_case_rows
from tests.plan_text import physical_plan

SINGLE_BYTES = {bytes([code]): code for code in range(256)}


def make_merge_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def make_backtracking_encoder(ranks: dict[bytes, int]):
    encoder = Encoder(ranks)
    return lambda text: array("i", encoder.encode(text)).tolist()


def load_public_ranks(filename: str = RANK_FILE) -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    ranks = load_public_ranks(request.param)
    return make_backtracking_encoder(ranks), make_merge_encoder(ranks)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=st.text() | st.text("aeinst '\n\t01.=é\x00\x1c\x85 😀", max_size=200))
def test_encoder_matches_tiktoken_on_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


def test_encoder_matches_tiktoken_on_long_words_and_runs(encoders):
    encode, reference_encode = encoders
    word = "".join(Random(1).choices("etaoin", k=20_000))
    for text in (
        word,
        "a" * 30_001,
        "=" * 1000,
        " " * 999 + "x",
        "<|endoftext|>",
        "ab " * 60_000,
    ):
        assert encode(text) == reference_encode(text)


@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_tiktoken_with_shuffled_ranks_and_full_cache(seed, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 16)
    rng = Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)})
    rng.shuffle(tokens)
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, start=256)}
    text = "".join(rng.choices("ab.", [9, 9, 1], k=2000))
    assert make_backtracking_encoder(ranks)(text) == make_merge_encoder(ranks)(text)


def test_edge_case_rows_round_trip_to_original_bytes(spark):
    tokenizer = load_tokenizer(spark)
    reference_encode = make_merge_encoder(load_public_ranks())
    for rows in (edge_case_rows(), []):
        encoded_df = documents(spark, rows).select(
            "text", tokenizer.encode("text").alias("ids")
        )
        new_columns = {
            "decoded": tokenizer.decode("ids"),
            "both": tokenizer.round_trip("text"),
        }
        actual = tuples(encoded_df.withColumns(new_columns))
        assert len(actual) == len(rows)
        for text, ids, decoded, round_trip in actual:
            assert round_trip == {"ids": ids, "decoded": decoded}
            assert (ids, decoded.decode()) == (reference_encode(text or ""), text or "")


def test_token_report_matches_reference_on_sample_data(spark, sample_dir):
    reference_encode = make_merge_encoder(load_public_ranks())
    expected = []
    for doc_id, text in tuples(
        read_documents(spark, sample_dir).select("doc_id", "text")
    ):
        ids = reference_encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    report_df = token_round_trip(spark, sample_dir)
    assert physical_plan(report_df).count("tokenizer(") == 1
    assert sorted(tuples(report_df)) == sorted(expected)


def test_unknown_ids_and_incomplete_vocabularies_raise(spark):
    decoded = Tokenizer(spark, SINGLE_BYTES | {b"ab": 300}).decode("value")
    assert evaluate(spark, decoded, [None], "ARRAY<INT>") == {None: b""}
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        evaluate(spark, decoded, [[299]], "ARRAY<INT>")
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer(spark, {b"a": 0})
