"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the document schema. See the operator that each stage calls for its handling of null,
empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from logweir.llm.corpus import read_documents, stored
from logweir.llm.exact_dedup import drop_exact_duplicates
from logweir.llm.expressions import null_to_empty
from logweir.llm.jaccard import drop_near_copies
from logweir.llm.mixing import Mix
from logweir.llm.quality import fit_quality, filter_by_quality_score
from logweir.llm.queries import (
    MIN_QUALITY,
    cycled_weights,
    load_tokenizer,
    training_labels,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in ``sf_dir`` and drop low-scoring documents."""
    return filter_by_quality_score(
        docs, fit_quality(docs, training_labels(spark, sf_dir)), MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest document ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_copies(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to match source weights that cycle through 5, 2, 1."""
    return Mix(docs, cycled_weights()).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode to the original text."""
    round_trip_col = load_tokenizer(spark).round_trip("text").alias("coded")
    return docs.select("doc_id", "source", "text", round_trip_col).select(
        "doc_id",
        "source",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("bigint").alias("n_tokens"),
        (col("coded.decoded") == null_to_empty("text").cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
