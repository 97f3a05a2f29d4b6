"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from logweir.sources.folders import Folder

# Broadcast threshold for lookup tables, measured as Parquet size on disk.
BROADCAST_BYTES = 4 * 1024**2

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] not in ("local", "local-cluster"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which must be set on a cluster."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete data materialized in this block when it exits. Intended for long-running processes."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def _write_to_scratch(rows: DataFrame) -> tuple[DataFrame, Folder]:
    spark = rows.sparkSession
    folder = Folder(spark, _scratch_root(spark)).new_child("step")
    rows.write.parquet(folder.path)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch space and read them back; the files are deleted when Spark exits.

    This truncates the lineage, survives executor loss, and gives the planner size statistics.
    """
    return _write_to_scratch(rows)[0]


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint up to ``BROADCAST_BYTES``. Larger joins shuffle and leave skew to AQE."""
    return broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it is small enough."""
    materialized, folder = _write_to_scratch(rows)
    return broadcast_if_small(materialized, folder.usage().bytes)
