"""Recover lines quarantined because of envelopes, relative URLs or extra line endings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit

from logweir import schemas
from logweir.functions.lines import RELATIVE_URL_PATTERN, is_access_line, utf8_text
from logweir.operators.merging import cached
from logweir.operators.messages import (
    ACCEPTED,
    UNPARSED,
    validate_lines,
    unwrap_envelopes,
    with_ingestion_metadata,
)
from logweir.schemas import COORDINATES, POINT_FIELDS
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import scratch_path
from logweir.sources.store import point_table, quarantine_table
from logweir.sources.table import Table

TRIM_CHARACTERS = " \t\r\n\N{BYTE ORDER MARK}"

RECOVERED_POINT_SCHEMA = f"{schemas.POINT_SCHEMA}, was_wrapped BOOLEAN"


def recover_quarantine(quarantine: Table, points: Table) -> None:
    """Move unparsed messages that pass validation after repair from quarantine to the point table.

    Each line is unwrapped, trimmed and revalidated with relative URLs allowed. Points are written
    first, so an interruption may leave a message in both tables but cannot lose it.
    """
    folders = quarantine.folders()
    unwrapped = unwrap_envelopes(quarantine.read_folders(folders))
    trimmed = unwrapped.withColumn("line", btrim("line", lit(TRIM_CHARACTERS)))
    is_recovered = (col("reason") == UNPARSED) & (col("outcome") == ACCEPTED)
    revalidated = validate_lines(trimmed, "line", RELATIVE_URL_PATTERN).select(
        *quarantine.columns,
        "was_wrapped",
        *POINT_FIELDS,
        is_recovered.alias("recovered"),
    )
    with cached(revalidated):
        points.append_missing(
            with_ingestion_metadata(revalidated.where("recovered")), COORDINATES
        )
        quarantine.replace(folders, revalidated.where("NOT recovered"))
    quarantine.sweep()


def recover_unparsed_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw topics' unparsed messages, then return the points recovered from them."""
    work_dir = work_dir or scratch_path(spark, "recovery")
    points = point_table(spark, f"{work_dir}/recovered_points", RECOVERED_POINT_SCHEMA)
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
    messages = read_dataset(spark, data_dir, "raw_messages")
    unparsed = messages.where(~is_access_line(utf8_text(col("msg_value"))))
    quarantine.append_missing(unparsed.withColumn("reason", lit(UNPARSED)), COORDINATES)
    recover_quarantine(quarantine, points)
    return points.read().select(*COORDINATES, "was_wrapped", *POINT_FIELDS)
