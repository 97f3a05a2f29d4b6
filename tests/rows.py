"""Builders for individual input rows. All addresses, URLs and log lines in the tests are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logweir.schemas import MEASUREMENT
from logweir.sources.datasets import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
NOON = datetime(2025, 3, 20, 12, tzinfo=timezone.utc)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, rows: list[dict], schema: str) -> None:
    columns = (column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_datasets(folder: Path, **datasets: list[dict]) -> str:
    for name, rows in datasets.items():
        write_rows(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def epoch_ns(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1) * 1000


def encode_varint(number: int, padding: int = 0) -> bytes:
    groups = [
        number >> shift & 127 for shift in range(0, max(number.bit_length(), 1), 7)
    ]
    groups += [0] * padding
    return bytes([group | 128 for group in groups[:-1]] + groups[-1:])


def fields(time: datetime | str = NOON, **changes: str) -> dict[str, str]:
    return {
        "ip": "10.0.0.1",
        "timestamp": time if isinstance(time, str) else time.isoformat(),
        "method": "GET",
        "url": "https://site.example/",
        "http_version": "1.1",
        "status": "200",
        "byte": "100",
    } | changes


def line(time: datetime | str = NOON, **changes: str) -> bytes:
    template = (
        '{ip} - - [{timestamp}] "{method} {url} HTTP/{http_version}" {status} {byte}\n'
    )
    return template.format(**fields(time, **changes)).encode()


def record(time: datetime | str = NOON, padding: int = 0, **changes: str) -> bytes:
    encoded_values = [value.encode() for value in fields(time, **changes).values()]
    return b"".join(
        encode_varint(2 * len(value), padding) + value for value in encoded_values
    )


def make_message(
    offset: int,
    value: bytes | None,
    topic: str = "user",
    partition: int = 0,
    time: datetime = NOON,
) -> dict:
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_value": value,
        "msg_time": time,
        "msg_time_type": 0,
    }


def make_point(offset: int, time: datetime = NOON, **changes) -> dict:
    return {
        "topic": "user_avro",
        "msg_partition": 0,
        "msg_offset": offset,
        "measurement": MEASUREMENT,
        "point_time": time,
        "ip": "10.0.0.1",
        "timestamp_ns": epoch_ns(time),
        "method": "GET",
        "url": "https://site.example/",
        "http_version": "1.1",
        "status": "200",
        "byte_count": 100,
    } | changes


def make_web_request(request_id: int, **changes) -> dict:
    return {
        "request_id": request_id,
        "service": "user",
        "requested_at": NOON,
        "ip": "10.0.0.1",
        "method": "GET",
        "url": "https://site.example/",
        "status": 200,
        "byte_count": 100,
    } | changes
