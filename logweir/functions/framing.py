"""Locate field boundaries in batches of Avro records.

Each field's offset depends on the previous field, so built-in expressions would generate a large
amount of code. This step runs as an Arrow UDF instead, one field at a time, vectorized across
records. It returns only offsets and sizes; the strings are extracted and validated in the JVM.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_VARINT_BYTES = 10

FAULTS = (None, "truncated", "bad_length")
_SOUND, _TRUNCATED, _BAD_LENGTH = range(len(FAULTS))


def parse_record_frame(value: Column, field_count: int) -> Column:
    """Return a struct with ``start_N`` (1-based) and ``size_N`` for each field N, plus ``fault``.

    ``fault`` is an index into ``FAULTS``. Sizes are null from the first malformed field onward.
    """

    def parse_batch(values: pa.Array) -> pa.Array:
        return _parse_frame_batch(values, field_count)

    span_fields = [f"start_{i} INT, size_{i} INT" for i in range(field_count)]
    return arrow_udf(parse_batch, f"STRUCT<{', '.join(span_fields)}, fault TINYINT>")(
        value
    )


def _parse_frame_batch(values: pa.Array, field_count: int) -> pa.StructArray:
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"\x00", np.uint8)
    record_start = offsets[:-1]
    record_end = offsets[1:]

    position = record_start
    fault = np.full(len(values), _SOUND, np.int8)
    columns = {}
    for i in range(field_count):
        start, length, is_invalid = _read_lengths(data, position)
        field_fault = np.select(
            [start > record_end, is_invalid, length > record_end - start],
            [_TRUNCATED, _BAD_LENGTH, _TRUNCATED],
        )
        fault = np.where(fault == _SOUND, field_fault, fault)
        size = np.where(fault == _SOUND, length, 0).astype(np.int32)
        columns[f"start_{i}"] = pa.array((start - record_start + 1).astype(np.int32))
        columns[f"size_{i}"] = pa.array(size, mask=fault != _SOUND)
        position = start + size
    columns["fault"] = pa.array(fault.astype(np.int8))
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _read_lengths(data: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Decode the zigzag varint at each position.

    Return the end offsets, the values and a mask of negative or overlong varints. Values are
    floats, which represent every valid length exactly and cannot overflow.
    """
    offsets = positions.copy()
    zigzag = np.zeros(len(positions))
    pending = np.arange(len(positions))
    for byte_index in range(MAX_VARINT_BYTES):
        byte = data.take(offsets[pending], mode="clip")
        zigzag[pending] += (byte & 0x7F) * 128.0**byte_index
        offsets[pending] += 1
        pending = pending[byte >= 0x80]
    is_invalid = data.take(positions, mode="clip") % 2 == 1
    is_invalid[pending] = True
    return offsets, zigzag / 2, is_invalid
