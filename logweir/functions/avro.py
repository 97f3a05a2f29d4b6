"""Bare Avro records of string fields, read and written without the optional Avro package.

On the wire each field is its length as a zigzag varint, then that many bytes of UTF-8.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, isnull, lit, when

from logweir.functions.framing import FAULTS, parse_record_frame
from logweir.schemas import TEXT_FIELDS

# The schema that other readers and writers of the encoded topics must use.
RECORD_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "LogRecord",
        "fields": [{"name": field, "type": "string"} for field in TEXT_FIELDS],
    }
)


def _varint_sql(number: str) -> str:
    """SQL for a number as a varint: seven bits a byte, lowest first, 128 added if more follow."""
    remainders = (
        f"transform(array(0, 7, 14, 21, 28), bits -> shiftright({number}, bits))"
    )
    next_byte = "unhex(hex(if(rest < 128, rest, rest & 127 | 128)))"
    return f"""CASE
        WHEN {number} < 128 THEN binary(chr({number}))
        WHEN {number} < 16384 THEN
            unhex(hex(shiftleft({number} & 127 | 128, 8) | shiftright({number}, 7)))
        ELSE aggregate(
            array_remove({remainders}, 0), X'', (done, rest) -> concat(done, {next_byte}))
    END"""


def encode_avro_record(
    rows: DataFrame, value: str, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Add the column ``value``: the record of the named text columns, null if one of them is."""
    lengths = [
        f"shiftleft(bigint(nvl(octet_length({f}), 0)), 1) AS {f}_zigzag" for f in fields
    ]
    parts = ", ".join(f"{_varint_sql(f'{f}_zigzag')}, binary({f})" for f in fields)
    return rows.selectExpr("*", *lengths).selectExpr(
        *rows.columns, f"concat({parts}) AS {value}"
    )


def decode_avro_record(
    rows: DataFrame, value: str, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Add the fields of the record in column ``value``, with ``fault`` and ``trailing_bytes``.

    ``fault`` is null for a readable record. Otherwise it is the first problem from the left,
    one of null_value, bad_length, truncated and bad_utf8, and the fields are not to be used.
    """
    framed = rows.withColumn("frame", parse_record_frame(col(value), len(fields)))
    texts = [
        f"try_validate_utf8(string(substr({value}, frame.start_{n}, frame.size_{n}))) AS {field}"
        for n, field in enumerate(fields)
    ]
    garbled = [
        f"({f} IS NULL AND frame.size_{n} IS NOT NULL)" for n, f in enumerate(fields)
    ]
    fault = (
        when(isnull(value), "null_value")
        .when(expr(" OR ".join(garbled)), "bad_utf8")
        .otherwise(get(lit(list(FAULTS)), "frame.fault"))
    )
    last = len(fields) - 1
    trailing = expr(f"length({value}) + 1 - frame.start_{last} - frame.size_{last}")
    return framed.selectExpr("*", *texts).select(
        *rows.columns, *fields, fault.alias("fault"), trailing.alias("trailing_bytes")
    )
