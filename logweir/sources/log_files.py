"""Read text files of any size as numbered lines of raw bytes, splitting on line feeds only."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    url_decode,
    when,
)

from logweir.session import temporary_settings
from logweir.sources.folders import Folder
from logweir.sources.scratch import lookup_table, materialize

WHOLE_FILE_BYTES = 16 * 1024**2

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def small_file_read_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune Spark for reading a directory tree of mostly small files.

    By default, Spark starts a task for every directory it lists and for every 32 files it reads.
    """
    num_tasks = str(4 * spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.files.openCostInBytes": "4k",
    }
    return temporary_settings(spark, settings)


def read_numbered_lines(
    spark: SparkSession,
    root: str,
    name_glob: str = "*",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read lines as ``file_path`` relative to ``root``, 1-based ``line_number`` and ``line_bytes``.

    Files up to ``whole_file_bytes`` are each read and numbered by a single task; larger files are
    read in parallel blocks. As usual in Spark, names that start with a dot or an underscore are
    treated as hidden.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": name_glob}
    file_path = relative_path(Folder(spark, root), "uri")
    files = spark.read.format("binaryFile").options(**options).load(root)
    small_files = files.where(col("length") <= whole_file_bytes)
    with_uri = small_files.select(col("_metadata.file_path").alias("uri"), "content")
    lines = _number_whole_files(with_uri.withColumn("file_path", file_path))
    is_large = col("_metadata.file_size") > whole_file_bytes
    if files.where(is_large).isEmpty():
        return lines
    text_df = spark.read.options(**options).text(root, lineSep="\n").where(is_large)
    return lines.unionByName(
        number_lines(text_df, file_path).withColumnRenamed("log", "file_path")
    )


def number_lines(text_df: DataFrame, log_key: Column) -> DataFrame:
    """Return ``log``, ``line_number`` and ``line_bytes`` for rows from Spark's text reader.

    ``log_key`` is derived from a file's ``uri``; files with the same key are numbered consecutively
    in file name order. Lines are materialized with their read order, so each block only needs the
    cumulative line count of the preceding blocks.
    """
    lines = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS read_order",
            "binary(value) AS line_bytes",
        )
    )
    blocks = lines.groupBy("uri", "file_size", "block").agg(
        count("*").alias("lines"),
        F.min("read_order").alias("first_read"),
        F.sum(length("line_bytes") + 1).alias("bytes_read"),
        log_key.alias("log"),
    )
    # Sort by length first because part numbers exceed their zero padding at 100,000.
    log_window = Window.partitionBy("log").orderBy(length("uri"), "uri", "block")
    # The text reader strips a leading byte order mark (BOM); detect it from the missing bytes.
    has_bom = col("file_size") > F.sum("bytes_read").over(
        Window.partitionBy("log", "uri")
    )
    block_offsets = blocks.select(
        "uri",
        "block",
        "log",
        "first_read",
        (F.sum("lines").over(log_window) - col("lines")).alias("lines_before"),
        (has_bom & (col("block") == 0)).alias("lost_mark"),
    )
    index = col("read_order") - col("first_read")
    bom_prefix = when(col("lost_mark") & (index == 0), lit(_BYTE_ORDER_MARK)).otherwise(
        b""
    )
    return lines.join(lookup_table(block_offsets), ["uri", "block"]).select(
        "log",
        (col("lines_before") + index + 1).alias("line_number"),
        concat(bom_prefix, "line_bytes").alias("line_bytes"),
    )


def relative_path(root: Folder, uri_col: str) -> Column:
    """Convert the file URI in ``uri_col`` to a path relative to ``root``."""
    encoded_path = regexp_replace(uri_col, r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root.absolute_path().rstrip("/")) + 2))


def _number_whole_files(files: DataFrame) -> DataFrame:
    has_trailing_newline = (substring("content", -1, 1) == lit(b"\n")).cast("int")
    body = substr("content", lit(1), length("content") - has_trailing_newline)
    with_utf8_flag = files.withColumn(
        "is_utf8", is_valid_utf8(col("content").cast("string"))
    )
    # Latin-1 maps bytes to characters one to one, so splitting preserves invalid UTF-8. Re-encoding
    # each line is slow, so valid UTF-8 files skip this round trip.
    is_utf8 = col("is_utf8")
    line_text = col("col")
    text = when(is_utf8, body.cast("string")).otherwise(decode(body, "ISO-8859-1"))
    line = when(is_utf8, line_text.cast("binary")).otherwise(
        encode(line_text, "ISO-8859-1")
    )
    split_lines = when(length("content") > 0, split(text, "\n"))
    return with_utf8_flag.select(
        "file_path", "is_utf8", posexplode(split_lines)
    ).select(
        "file_path",
        (col("pos") + 1).cast("bigint").alias("line_number"),
        line.alias("line_bytes"),
    )
