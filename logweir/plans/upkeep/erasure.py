"""Erase the requests of specified clients from topics, the store and log files.

Each table is updated atomically, and only folders with matching records are rewritten. Superseded
files are deleted if this run wrote them; ``list_obsolete_folders`` reports the rest.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    decode,
    encode,
    explode,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    substring_index,
    transform,
    when,
)

from logweir.operators.merging import distinct_values
from logweir.operators.messages import compute_once, with_point_date
from logweir.operators.skew import salted_join
from logweir.schemas import COORDINATES
from logweir.sources.datasets import SCHEMAS, read_dataset
from logweir.sources.log_files import relative_path
from logweir.sources.scratch import lookup_table, materialize, scratch_path
from logweir.sources.store import point_table
from logweir.sources.table import LoadId, Table

_IPV4_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"


def _bytes_to_chars(column: str) -> Column:
    """Decode each byte as one character, so that regexes work on arbitrary binary data."""
    return decode(column, "ISO-8859-1")


def extract_ips_from_text(chars: Column) -> Column:
    """Extract IPv4 addresses that are not part of a longer sequence of digits and dots."""
    return regexp_extract_all(chars, lit(f"(?<![0-9.]){_IPV4_PATTERN}(?![0-9.])"), 0)


def extract_ips_from_record(chars: Column) -> Column:
    """Extract candidate IP addresses stored as length-prefixed strings, as in an Avro record."""

    def parse_field(candidate: Column) -> Column:
        zigzag_length = F.ascii(candidate) % 128
        payload = regexp_extract(candidate, "[0-9.]+", 0)
        field = left(payload, shiftright(zigzag_length, 1))
        return when(2 * length(field) == zigzag_length, field)

    length_prefixed_pattern = r"(?:[\x0e-\x1e]|[\x8e-\x9e]\x80{0,8}\x00)[0-9.]{7,15}"
    return transform(
        regexp_extract_all(chars, lit(length_prefixed_pattern), 0), parse_field
    )


def _lines() -> Column:
    return regexp_extract_all(
        _bytes_to_chars("file_bytes"), lit(r"[^\n]*+\n|[^\n]++"), 0
    )


def _find_address_matches(
    records: DataFrame, keys: list[str], extracted_ips: Column, addresses: DataFrame
) -> DataFrame:
    """Return ``folder``, the keys and ``ip`` for each match between a record and ``addresses``."""
    candidates = records.select("folder", *keys, explode(extracted_ips).alias("ip"))
    return lookup_table(
        salted_join(candidates, addresses, ["ip"], keys, "left_semi").distinct()
    )


def _with_folder(table: Table) -> DataFrame:
    if table.is_empty():
        return table.read().withColumn("folder", lit(""))
    file_path = relative_path(table.root, "_metadata.file_path")
    return table.read().withColumn("folder", substring_index(file_path, "/", 2))


def _build_erasure_report(
    counts_before: DataFrame, counts_after: DataFrame, matches: DataFrame, location: str
) -> DataFrame:
    """Build the report from the record ``count`` per location before and after erasure."""
    address_counts = matches.groupBy(location).agg(
        count_distinct("ip").alias("addresses")
    )
    counts = counts_before.join(counts_after.toDF(location, "kept"), location, "left")
    return (
        counts.join(address_counts, location, "left")
        .fillna(0)
        .selectExpr(
            f"{location} AS location", "count - kept AS erased", "kept", "addresses"
        )
    )


def erase_rows(
    table: Table, keys: list[str], extracted_ips: Column, addresses: DataFrame
) -> DataFrame:
    """Delete rows whose ``extracted_ips`` contain a listed ``ip`` and report counts per topic.

    Rows that share the same keys must be duplicates.
    """
    counts_before = materialize(table.read().groupBy("topic").count())
    matches = _find_address_matches(_with_folder(table), keys, extracted_ips, addresses)
    if folders := distinct_values(matches, "folder"):
        table.replace(
            folders, table.read_folders(folders).join(matches, keys, "left_anti")
        )
    table.sweep()
    return _build_erasure_report(
        counts_before, table.read().groupBy("topic").count(), matches, "topic"
    )


def erase_lines(files: Table, addresses: DataFrame) -> DataFrame:
    """Delete lines containing a listed ``ip`` from a table of files and report counts per file."""
    line_counts = ["file_path", size(_lines()).cast("bigint").alias("count")]
    counts_before = materialize(files.read().select(*line_counts))
    lines = _with_folder(files).select(
        "*", posexplode(_lines()).alias("number", "line")
    )
    matches = _find_address_matches(
        lines, ["file_path", "number"], extract_ips_from_text(col("line")), addresses
    )
    if folders := distinct_values(matches, "folder"):
        lines_to_erase = matches.groupBy("file_path").agg(
            collect_set("number").alias("erased")
        )
        marked_files = files.read_folders(folders).join(
            lines_to_erase, "file_path", "left"
        )
        with_lines = compute_once(
            marked_files, lines=when(isnotnull("erased"), _lines())
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "erased")
        retained_lines = transform(retained_indices, lambda index: col("lines")[index])
        content = when(
            isnotnull("erased"), encode(array_join(retained_lines, ""), "ISO-8859-1")
        )
        files.replace(
            folders,
            with_lines.withColumn("file_bytes", coalesce(content, "file_bytes")),
        )
    files.sweep()
    return _build_erasure_report(
        counts_before, files.read().select(*line_counts), matches, "file_path"
    )


def erase_client_addresses(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Erase clients from copies of all four sources and report erased and retained counts.

    ``addresses`` has an ``ip`` column and can be any size. It defaults to all IPs labeled non-bot.
    """
    work_dir = work_dir or scratch_path(spark, "erasure")
    if addresses is None:
        addresses = read_dataset(spark, data_dir, "address_labels").where("NOT is_bot")
    is_dotted_quad = col("ip").rlike(rf"\A{_IPV4_PATTERN}\z")
    target_ips = lookup_table(addresses.where(is_dotted_quad).select("ip").distinct())
    ip_exprs = {
        "raw_messages": extract_ips_from_text(_bytes_to_chars("msg_value")),
        "encoded_messages": extract_ips_from_record(_bytes_to_chars("msg_value")),
        "access_points": array("ip"),
    }
    reports = []
    for name in (*ip_exprs, "log_files"):
        source = read_dataset(spark, data_dir, name)
        copy = _create_working_copy(source, name, f"{work_dir}/erased_{name}")
        keys = [
            column for column in (*COORDINATES, "point_time") if column in copy.columns
        ]
        counts = (
            erase_rows(copy, keys, ip_exprs[name], target_ips)
            if keys
            else erase_lines(copy, target_ips)
        )
        locations = source.select(
            lit(name), "topic" if keys else "file_path"
        ).distinct()
        report = locations.toDF("source_table", "location").join(
            counts, "location", "left"
        )
        reports.append(report.fillna(0).select("source_table", *counts.columns))
    return materialize(reduce(DataFrame.union, reports))


def _create_working_copy(source: DataFrame, name: str, path: str) -> Table:
    if name == "access_points":
        copy = point_table(source.sparkSession, path)
        source = with_point_date(source)
    else:
        copy = Table(source.sparkSession, path, SCHEMAS[name])
    copy.append(source, LoadId("copy"))
    return copy
