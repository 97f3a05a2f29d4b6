"""Import a time-series store's text dump.

The dump has one ``measurement field=value time`` entry for each field of each point. String values
are quoted and may contain newlines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    decode,
    encode,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    timestamp_micros,
    when,
    zeroifnull,
)

from logweir.functions.line_protocol import FIELD_COLUMNS, INTEGER_FIELDS
from logweir.functions.lines import utf8_text
from logweir.operators.merging import cached
from logweir.operators.messages import compute_once, with_point_date
from logweir.schemas import POINT_FIELD_COLUMNS
from logweir.sources.log_files import small_file_read_settings, read_numbered_lines
from logweir.sources.scratch import lookup_table, materialize
from logweir.sources.store import point_table
from logweir.sources.table import Table

IMPORTED_POINT_SCHEMA = (
    f"measurement STRING, point_time TIMESTAMP, {POINT_FIELD_COLUMNS}"
)
INVALID_POINT_SCHEMA = f"{IMPORTED_POINT_SCHEMA}, reason STRING"
MALFORMED_ENTRY_SCHEMA = (
    "file_path STRING, line_number BIGINT, entry BINARY, reason STRING"
)

# Time comes first because sorting is faster with a high-cardinality leading key.
_POINT_KEY = ["point_time", "measurement"]
_LINE_KEY = ["file_path", "line_number"]

_PREFIX_PATTERN = r"\A((?:[^ ,\\\n]|\\[ ,])++) ([a-z_]++)="
_TEXT_PATTERN = r'(?:[^"\\]++|\\["\\])*+'
_TIMESTAMP_PATTERN = r" (-?[0-9]{1,22})\z"
_ENTRY_PATTERN = f'{_PREFIX_PATTERN}(-?[0-9]++i|"{_TEXT_PATTERN}"){_TIMESTAMP_PATTERN}'

# Fast path: nearly every line is a well-formed entry with an unescaped measurement and numbers that
# cannot overflow. Parsing these with substrings is faster than using regex capture groups.
_FAST_PATH_INTEGER_PATTERN = r"(?:-?[1-8]\d{18}|-?[1-9]\d{0,17}|0)"
_INTEGER_KEY_PATTERN = "|".join(INTEGER_FIELDS)
_TEXT_KEY_PATTERN = "|".join(
    field for field in FIELD_COLUMNS if field not in INTEGER_FIELDS
)
_FAST_PATH_ENTRY_PATTERN = (
    rf"\A[^ ,=\\]+ (?:(?:{_INTEGER_KEY_PATTERN})={_FAST_PATH_INTEGER_PATTERN}i"
    rf'|(?:{_TEXT_KEY_PATTERN})="[^"\\]*(?:\\["\\][^"\\]*)*+") {_FAST_PATH_INTEGER_PATTERN}\z'
)


def read_entries(spark: SparkSession, dump_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read a directory tree and return parsed fast-path entries and unparsed slow-path entries.

    Slow-path entries have a ``file_path``, first ``line_number`` and raw bytes in ``entry``. A
    multiline entry runs from a line that opens a quoted string to the next that closes one. Only
    those lines are paired and shuffled, and a malformed entry does not affect later entries.
    """
    lines = read_numbered_lines(spark, dump_dir).withColumnRenamed(
        "line_bytes", "entry"
    )
    is_fast_path = coalesce(
        utf8_text(col("entry")).rlike(_FAST_PATH_ENTRY_PATTERN), lit(False)
    )
    fast_path = lines.where(is_fast_path)
    slow_path = materialize(lines.where(~is_fast_path))
    span_lines = lookup_table(_expand_multiline_spans(slow_path))
    # A line inside a multiline string can also match the fast-path pattern.
    false_matches = lookup_table(
        span_lines.select(_LINE_KEY).subtract(slow_path.select(_LINE_KEY))
    )
    if not false_matches.isEmpty():
        slow_path = slow_path.unionByName(
            materialize(lines.join(false_matches, _LINE_KEY, "left_semi"))
        )
        fast_path = fast_path.join(false_matches, _LINE_KEY, "left_anti")

    text = decode("entry", "ISO-8859-1")
    with_spans = slow_path.join(span_lines, _LINE_KEY, "left")
    is_single_line = isnull("first") | text.rlike(
        f'{_PREFIX_PATTERN}"{_TEXT_PATTERN}"{_TIMESTAMP_PATTERN}'
    )
    sorted_lines = sort_array(collect_list(struct("line_number", text.alias("text"))))[
        "text"
    ]
    entry_bytes = encode(array_join(sorted_lines, "\n"), "ISO-8859-1")
    multiline = (
        with_spans.where(~is_single_line).groupBy("file_path", "first").agg(entry_bytes)
    )
    single_line = with_spans.where(is_single_line).select(*_LINE_KEY, "entry")
    return _parse_entries(fast_path), single_line.union(multiline)


def _expand_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return one row per line of each multiline string, with its starting line as ``first``."""
    text = decode("entry", "ISO-8859-1")
    opens_quote = text.rlike(rf'{_PREFIX_PATTERN}"{_TEXT_PATTERN}\z')
    closes_quote = text.rlike(rf'\A{_TEXT_PATTERN}"{_TIMESTAMP_PATTERN}')
    boundaries = lines.where(opens_quote | closes_quote).select(
        "file_path",
        "line_number",
        opens_quote.alias("opens"),
        closes_quote.alias("closes"),
    )
    file_window = Window.partitionBy("file_path").orderBy("line_number")
    line_number = col("line_number")
    end_line = when(
        col("opens"), lead(when(col("closes"), line_number)).over(file_window)
    )
    paired = boundaries.withColumns(
        {"last": end_line, "mark": row_number().over(file_window)}
    )
    # A line can match as both an end and a start, so keep every other pair in a run of candidates.
    run_offset = zeroifnull(F.max(when(isnull("last"), col("mark"))).over(file_window))
    spans = paired.withColumn("turn", col("mark") - run_offset).where("turn % 2 = 1")
    span_line_numbers = explode(sequence(line_number, "last")).alias("line_number")
    return spans.select("file_path", line_number.alias("first"), span_line_numbers)


def _parse_entries(entries: DataFrame) -> DataFrame:
    """Parse fast-path entries into ``measurement``, ``point_time``, ``field`` and ``value``."""
    text = col("entry").cast("string")
    raw_value = col("written")
    head_and_tail = {
        "head": substring_index(text, "=", 1),
        "tail": substring_index(text, " ", -1),
    }
    value_start = octet_length("head") + when(
        col("field").isin(*INTEGER_FIELDS), 2
    ).otherwise(3)
    value_end = length("entry") - octet_length("tail") - 1
    extracted_columns = {
        "written": substring("entry", value_start, value_end - value_start).cast(
            "string"
        ),
        "nanos": col("tail").try_cast("bigint"),
    }
    with_field = entries.withColumns(head_and_tail).withColumn(
        "field", substring_index("head", " ", -1)
    )
    return with_field.withColumns(extracted_columns).select(
        substring_index("head", " ", 1).alias("measurement"),
        expr("timestamp_micros((nanos - pmod(nanos, 1000)) div 1000) AS point_time"),
        "field",
        when(raw_value.contains("\\"), _unescape(raw_value))
        .otherwise(raw_value)
        .alias("value"),
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add ``measurement``, ``point_time``, ``field``, ``value`` and, if invalid, a ``reason``."""
    text = utf8_text(col("entry"))
    groups = enumerate(["measurement", "field", "written", "nanos"], start=1)
    extracted = compute_once(
        entries,
        **{name: regexp_extract(text, _ENTRY_PATTERN, index) for index, name in groups},
    )
    raw_value = col("written")
    is_integer = col("field").isin(*INTEGER_FIELDS)
    integer_value = (
        left(raw_value, length(raw_value) - 1).try_cast("bigint").cast("string")
    )
    string_value = when(
        raw_value.startswith('"'), substr(raw_value, lit(2), length(raw_value) - 2)
    )
    micros = floor(col("nanos").try_cast("decimal(25,0)") / 1000).try_cast("bigint")
    typed = extracted.withColumns(
        {
            "measurement": _unescape(col("measurement")),
            "point_time": timestamp_micros(micros),
            "value": when(is_integer, integer_value).otherwise(_unescape(string_value)),
        }
    )
    reason = (
        when(isnull("point_time"), "unreadable")
        .when(~col("field").isin(*FIELD_COLUMNS), "unknown_field")
        .when(isnull("value"), "wrong_type")
    )
    return typed.withColumn("reason", reason).drop("written", "nanos")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def assemble_points(fields: DataFrame) -> DataFrame:
    """Pivot to one row per measurement and time, with a ``reason`` if incomplete or conflicting."""
    columns, conflicts = [], []
    for position, (field, column) in enumerate(FIELD_COLUMNS.items(), start=1):
        value = when(col("slot") == position, col("value"))
        data_type = "bigint" if field in INTEGER_FIELDS else "string"
        columns.append(F.min(value).cast(data_type).alias(column))
        conflicts.append(F.min(value) != F.max(value))
    field_position = array_position(lit(list(FIELD_COLUMNS)), col("field")).alias(
        "slot"
    )
    # A point's fields are in different files, so map-side aggregation would only widen the rows.
    repartitioned = fields.select(*_POINT_KEY, field_position, "value").repartition(
        *_POINT_KEY
    )
    points = repartitioned.groupBy(*_POINT_KEY).agg(
        *columns, greatest(*conflicts).alias("conflicts")
    )
    is_incomplete = greatest(*map(isnull, FIELD_COLUMNS.values()))
    reason = when(is_incomplete, "incomplete").when(col("conflicts"), "conflicting")
    return points.withColumn("reason", reason).drop("conflicts")


class DumpImport:
    """Loads dumps into ``points`` and records the latest import's rejected entries and points."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.points = point_table(
            spark, f"{work_dir}/imported_points", IMPORTED_POINT_SCHEMA
        )
        self.bad_entries = Table(
            spark, f"{work_dir}/unreadable_entries", MALFORMED_ENTRY_SCHEMA
        )
        self.bad_points = Table(
            spark, f"{work_dir}/partial_points", INVALID_POINT_SCHEMA
        )

    def load(self, dump_dir: str) -> DataFrame:
        """Append the dump's points that are not already in the table, and return the table."""
        spark = self.points.spark
        is_invalid = isnotnull("reason")
        with small_file_read_settings(spark):
            fast_path, slow_path = read_entries(spark, dump_dir)
            entries = parse_entries(slow_path)
            parsed = materialize(
                entries.withColumn("entry", when(is_invalid, col("entry")))
            )
            self.bad_entries.overwrite(parsed.where(is_invalid))
            fields = fast_path.union(
                parsed.where(~is_invalid).select(fast_path.columns)
            )
            with cached(assemble_points(fields)) as points:
                self.bad_points.overwrite(points.where(is_invalid))
                new_points = self.points.missing(
                    with_point_date(points.where(~is_invalid)), _POINT_KEY
                )
                self.points.append(self.points.balanced(new_points))
        return self.points.read().drop("point_date")
