"""Attribute requests to client networks and countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from logweir.functions.http import ipv4_to_int
from logweir.functions.numbers import exact_sum
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import lookup_table

LAST_IPV4 = 2**32 - 1

# Each grid divides the address space into cells of 2 ** bits addresses.
GRID_BITS = (4, 12, 20, 28)
_MAX_CELLS_PER_BLOCK = 16


def join_narrowest_blocks(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the ``block_id`` of the narrowest range containing each ``number`` (lowest id on ties).

    The range join is rewritten as an equi-join on grid cells. Each block is indexed in the finest
    grid where it spans few cells, and each address probes one cell per grid, so neither a very wide
    block nor many narrow ones cause a row explosion.
    """
    low = greatest("first_address", lit(0))
    high = least("last_address", lit(LAST_IPV4))
    candidate_bits = [
        when(high - low < _MAX_CELLS_PER_BLOCK << bits, bits) for bits in GRID_BITS
    ]
    cells = (
        blocks.where(low <= high)
        .withColumns({"bits": coalesce(*candidate_bits), "low": low, "high": high})
        .selectExpr(
            "bits AS block_bits",
            "explode(sequence(shiftright(low, bits), shiftright(high, bits))) AS cell",
            "low",
            "high",
            "CAST(last_address AS DECIMAL(20)) - first_address AS width",
            "block_id",
        )
    )
    join_condition = expr(
        "bits = block_bits AND shiftright(number, bits) = cell AND number >= low AND number <= high"
    )
    return (
        addresses.withColumn("bits", explode(lit(list(GRID_BITS))))
        .join(lookup_table(cells), join_condition, "left")
        .where(isnotnull("block_id") | (col("bits") == GRID_BITS[0]))
        .groupBy(*addresses.columns)
        .agg(expr("min_by(block_id, (block_id IS NULL, width, block_id)) AS block_id"))
    )


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by network block, with separate rows for uncovered and invalid IPs."""
    blocks = read_dataset(spark, data_dir, "network_blocks")
    addresses = (
        read_dataset(spark, data_dir, "access_points")
        .groupBy("ip")
        .agg(count("*").alias("requests"), exact_sum("byte_count").alias("total_bytes"))
        .withColumn("number", ipv4_to_int(col("ip")))
    )
    match_kind = when(isnull("number"), "invalid").when(isnull("block_id"), "uncovered")
    totals = (
        join_narrowest_blocks(addresses, blocks)
        .groupBy(match_kind.otherwise("matched").alias("match_kind"), "block_id")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("addresses"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
    return totals.join(blocks, "block_id", "left").select(
        "match_kind",
        "block_id",
        "network_name",
        "country_code",
        "requests",
        "addresses",
        "total_bytes",
    )
