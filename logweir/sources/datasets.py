"""Read input datasets from a data directory.

A dataset is a Parquet file or directory named ``<dataset>.parquet``. If it is missing, messages and
points are read from the ingestion output tables, so an ingestion work directory can also be used
as a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from logweir import schemas
from logweir.sources.folders import Folder
from logweir.sources.store import point_table
from logweir.sources.topics import ArchivedTopics, FolderTopics

SCHEMAS = {
    "raw_messages": schemas.MESSAGE_SCHEMA,
    "encoded_messages": schemas.MESSAGE_SCHEMA,
    "access_points": schemas.POINT_SCHEMA,
    "request_records": schemas.REQUEST_SCHEMA,
    "log_files": schemas.LOG_FILE_SCHEMA,
    "offset_scrapes": schemas.OFFSET_SCRAPE_SCHEMA,
    "address_labels": schemas.ADDRESS_LABEL_SCHEMA,
    "network_blocks": schemas.NETWORK_BLOCK_SCHEMA,
}


def _is_table(spark: SparkSession, path: str) -> bool:
    return (
        Folder(spark, path).exists() and not Folder(spark, f"{path}.parquet").exists()
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its declared schema."""
    path, schema = f"{data_dir}/{name}", SCHEMAS[name]
    if schema == schemas.POINT_SCHEMA and _is_table(spark, path):
        return point_table(spark, path).read().drop("point_date")
    if schema == schemas.MESSAGE_SCHEMA and _is_table(spark, path):
        return FolderTopics(spark, path).read()
    return spark.read.schema(schema).parquet(f"{path}.parquet")


def dataset_topics(spark: SparkSession, data_dir: str, name: str) -> ArchivedTopics:
    """Expose a message dataset as topics that streams can subscribe to."""
    path = f"{data_dir}/{name}"
    if _is_table(spark, path):
        return FolderTopics(spark, path)
    return ArchivedTopics(spark, f"{path}.parquet")


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each dataset in ``data_dir`` as a temporary view with the same name."""
    for name in SCHEMAS:
        if any(
            Folder(spark, f"{data_dir}/{name}{suffix}").exists()
            for suffix in ("", ".parquet")
        ):
            read_dataset(spark, data_dir, name).createOrReplaceTempView(name)
