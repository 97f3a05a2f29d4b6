"""Helpers for reading a corpus, building row keys and applying keep/drop decisions."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)

from logweir.session import temporary_settings
from logweir.sources.scratch import lookup_table, materialize

# Above this many buckets, a task processes several buckets sequentially.
MAX_TASKS = 100_000

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "1m")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet``, which has at least ``doc_id``, ``text`` and ``source``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels.parquet``, which has ``doc_id`` and 0/1 labels ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and free its shuffle files immediately."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a join input like ``stored``; broadcast if measured as small, else shuffle."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return lookup_table(df)


def compute_total(df: DataFrame, column: Column | str) -> int:
    """Sum ``column`` over all rows, returning 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def choose_group_count(
    spark: SparkSession, num_items: int, items_per_group: int
) -> int:
    """Return the group count for a target group size, with enough groups to use every core."""
    return max(spark.sparkContext.defaultParallelism, -(-num_items // items_per_group))


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Partition evenly and group by zero-based ``bucket``, one task each up to ``MAX_TASKS``."""
    bucketed = df.withColumn("bucket", col("bucket").cast("int"))
    return bucketed.repartitionById(min(num_buckets, MAX_TASKS), "bucket").groupBy(
        "bucket"
    )


def row_key(docs: DataFrame) -> Column:
    """Build a compact key from ``doc_id`` and a text hash. Ids may be null or duplicated.

    Rows with the same id and text count as duplicates, regardless of their other columns.
    """
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def first_row_key(key_col: str) -> Column:
    """Return an aggregate that selects the row key with the smallest id, nulls last."""
    return F.min(struct(isnull(f"{key_col}.doc_id"), col(key_col).alias("key")))["key"]


def expand_decisions(decisions: DataFrame) -> DataFrame:
    """Explode each decision into ``copies`` rows, marking at most one as ``kept``."""
    exploded = decisions.withColumn("copy", explode(sequence(lit(1), "copies")))
    is_kept = expr("kept AND copy = 1")
    return exploded.withColumns({"doc_id": col("row_key.doc_id"), "kept": is_kept})


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` marked ``kept``."""
    affected = materialize_lookup(
        decisions.where("NOT kept OR copies > 1").select("row_key", "kept")
    )
    join_cond = row_key(docs) == affected["row_key"]
    unaffected = docs.join(affected, join_cond, "left_anti")
    duplicate_keys = affected.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    deduped = docs.join(duplicate_keys, join_cond, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unaffected.union(deduped)
