"""Sample the points to keep beyond the retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from logweir.functions.http import is_server_error
from logweir.operators.messages import with_point_date
from logweir.schemas import (
    COORDINATE_COLUMNS,
    COORDINATES,
    POINT_FIELD_COLUMNS,
    POINT_FIELDS,
)
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import scratch_path
from logweir.sources.store import point_table

SAMPLED_POINT_SCHEMA = f"{COORDINATE_COLUMNS}, point_time TIMESTAMP, {POINT_FIELD_COLUMNS}, picked BOOLEAN, weight INT"


def sample_traces(points: DataFrame, num_buckets: int = 10, seed: int = 0) -> DataFrame:
    """Return all server errors, plus all requests from one in ``num_buckets`` IP addresses.

    Sampling is hash-based, so the same addresses are selected across runs and time periods.
    ``weight`` is the number of requests each row represents.
    """
    is_sampled = pmod(xxhash64(lit(seed), "ip"), lit(num_buckets)) == 0
    return (
        points.select(
            *COORDINATES, "point_time", *POINT_FIELDS, is_sampled.alias("picked")
        )
        .where(col("picked") | is_server_error())
        .distinct()
        .withColumn("weight", when(is_server_error(), 1).otherwise(num_buckets))
    )


def sample_client_traces(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return all server errors plus the traces of a 10% sample of IP addresses."""
    path = f"{work_dir or scratch_path(spark, 'sample')}/sampled_points"
    sample = point_table(spark, path, SAMPLED_POINT_SCHEMA)
    traces = sample_traces(read_dataset(spark, data_dir, "access_points"))
    sample.overwrite(sample.balanced(with_point_date(traces)))
    return sample.read().drop("point_date")
