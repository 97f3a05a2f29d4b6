"""The point and quarantine tables written by ingestion."""

from pyspark.sql import SparkSession

from logweir import schemas
from logweir.sources.table import Table


def point_table(
    spark: SparkSession, path: str, schema: str = schemas.POINT_SCHEMA
) -> Table:
    """Return the time-series table, partitioned by UTC ingestion date."""
    return Table(spark, path, f"{schema}, point_date DATE", partition_by="point_date")


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected messages: coordinates, raw bytes and first rejection reason."""
    return Table(spark, path, schemas.QUARANTINE_SCHEMA)
