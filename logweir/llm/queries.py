"""Jobs that each apply one operator to a data directory and return per-document results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    expr,
    get,
    inline,
    length,
    lit,
    sha2,
    size,
)

from logweir.llm.bpe import Tokenizer, read_ranks
from logweir.llm.corpus import read_documents, read_labels
from logweir.llm.exact_dedup import find_exact_duplicates
from logweir.llm.identifiers import KINDS
from logweir.llm.jaccard import find_near_copies
from logweir.llm.labelled import is_held_out
from logweir.llm.mixing import Mix
from logweir.llm.pseudonyms import pseudonymise
from logweir.llm.quality import fit_quality
from logweir.llm.repeats import remove_repeats
from logweir.llm.sharding import assign_shards
from logweir.llm.toxicity import fit_toxicity

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
RANK_FILE = "byte_bpe_50k.tiktoken"

# Spark config that holds the pseudonymisation key. The fallback is public and offers no protection.
SECRET_CONF_KEY = "spark.logweir.pseudonyms.secret"
_DEMO_KEY = "for trying things out"


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for classifier training, excluding the held-out 20%."""
    return read_labels(spark, data_dir).where(~is_held_out())


def cycled_weights(weights: tuple[float, ...] = (5, 2, 1)) -> Column:
    """Assign the weights to sources in round-robin order."""
    return get(lit(list(weights)), col("source_number") % len(weights))


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50k byte-level tokenizer from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer(spark, read_ranks(os.path.join(vocab_dir, RANK_FILE)))


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and the document to keep from each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it would be flagged."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return _predict_labels(docs, model.score("text"), MIN_TOXICITY)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed and kept per document when dropping repeats of 400 bytes or more."""
    removed_bytes = expr(
        "aggregate(removed, 0L, (so_far, span) -> so_far + span.stop - span.start)"
    )
    return remove_repeats(read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_near_copies(read_documents(spark, data_dir), words=4, threshold=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    return Mix(read_documents(spark, data_dir), cycled_weights()).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it would be kept."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(docs, training_labels(spark, data_dir))
    return _predict_labels(docs, model.score("text"), MIN_QUALITY)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes.

    Adding a shard requires a full repack, so ``grown_shard`` cannot be predicted and is null.
    """
    return assign_shards(read_documents(spark, data_dir), shards).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        "CAST(NULL AS INT) AS grown_shard",
        "n_words",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the personal identifiers in each text and count the replacements by kind."""
    result = pseudonymise(col("text"), spark.conf.get(SECRET_CONF_KEY, _DEMO_KEY))
    pseudonymised = read_documents(spark, data_dir).select(
        "doc_id", inline(array(result))
    )
    n_replaced = size("kinds").cast("bigint")
    counts = (
        (n_replaced - size(array_remove("kinds", k))).alias(f"n_{k}") for k in KINDS
    )
    return pseudonymised.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), *counts
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    tokenizer = load_tokenizer(spark)
    tokenized = docs.select("doc_id", tokenizer.round_trip("text").alias("coded"))
    return tokenized.select("doc_id", "coded.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("ARRAY<STRING>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
