"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Only the most frequent keys are salted. Any other key has less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
MAX_SALT_BUCKETS = 8192
ROWS_PER_LANE = 64


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join. ``right`` has one row per key and can be large.

    Hot keys in ``left`` are salted by a hash of ``spread_by``, and the matching ``right`` row is
    replicated to each salt bucket. Only the hashes of at most ``MAX_HOT_KEYS`` keys are broadcast.
    Finding them takes an extra scan of ``left``, unless ``sizes`` provides the keys and their
    ``count``. The join keys must have the same types in all inputs.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    if sizes is None:
        sizes = left.groupBy(key_hash).count()
    else:
        sizes = sizes.where(col("count") > ROWS_PER_LANE)
        sizes = sizes.groupBy(key_hash).agg(F.sum("count").alias("count"))
    candidates = sizes.where(col("count") > ROWS_PER_LANE).orderBy(
        desc("count"), "key_hash"
    )
    hot_key_buckets = least(
        ceil(col("count") / ROWS_PER_LANE), lit(MAX_SALT_BUCKETS)
    ).alias("lanes")
    hot_keys = broadcast(
        candidates.limit(MAX_HOT_KEYS).select("key_hash", hot_key_buckets)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(hot_keys, "key_hash", "left")
        return joined.select(*df.columns, salt.alias("lane"))

    num_buckets = coalesce("lanes", lit(1))
    salted_left = with_salt(left, pmod(xxhash64(*spread_by), num_buckets))
    replicated_right = with_salt(right, explode(sequence(lit(0), num_buckets - 1)))
    return salted_left.join(replicated_right, [*keys, "lane"], how).drop("lane")
