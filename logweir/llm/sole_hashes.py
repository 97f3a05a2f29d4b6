"""Distributed detection of hashes that occur at exactly one location.

Each task deduplicates map-side first, so a frequent hash costs one entry per input block. Entries
are packed into arrays, at about ten bytes each, and shuffled to buckets of bounded size. Each entry
includes its location, which avoids a join back on the hash.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.arrays import (
    to_arrow_lists,
    flatten_lists,
    rebatch_columns,
    group_by_key,
    mix64,
)
from logweir.llm.corpus import group_by_bucket, choose_group_count

ENTRIES_PER_BUCKET = 1_000_000

_MULTIPLE_LOCATIONS = -1
_REQUEST_COLUMNS = ["bucket", "hashes", "owners", "offsets"]
_RESPONSE_COLUMNS = ["bucket", "owners", "offsets"]


class HashEntries(NamedTuple):
    """Hashes and their locations: an owner id and a non-negative offset within that owner."""

    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


def find_unique_hash_offsets(
    rows: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[HashEntries]],
    entry_count: int,
) -> DataFrame:
    """Return the unordered ``offsets`` of hashes that occur at exactly one location, per ``owner``.

    Owners with no unique hashes are omitted. ``entry_count`` estimates the total number of entries.
    """
    num_buckets = choose_group_count(rows.sparkSession, entry_count, ENTRIES_PER_BUCKET)

    def partition_by_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (entries for batch in batches for entries in extract_entries(batch))
        for block in rebatch_columns(chunks, ENTRIES_PER_BUCKET):
            entries = _deduplicate_hashes(HashEntries(*block))
            yield pa.record_batch(
                _packed(entries.hashes, num_buckets, *entries), _REQUEST_COLUMNS
            )

    def filter_unique(bucket: pa.Table) -> pa.Table:
        entries = _deduplicate_hashes(
            HashEntries(
                *(flatten_lists(bucket[name])[0] for name in HashEntries._fields)
            )
        )
        unique_indices = np.flatnonzero(entries.offsets != _MULTIPLE_LOCATIONS)
        owners = entries.owners[unique_indices]
        offsets = entries.offsets[unique_indices]
        return pa.table(
            _packed(mix64(owners.view(np.uint64)), num_buckets, owners, offsets),
            _RESPONSE_COLUMNS,
        )

    def group_by_owner(bucket: pa.Table) -> pa.Table:
        owners, order, bounds = group_by_key(flatten_lists(bucket["owners"])[0])
        offsets = to_arrow_lists(flatten_lists(bucket["offsets"])[0][order], bounds)
        return pa.table({"owner": owners, "offsets": offsets})

    location_schema = "owners ARRAY<BIGINT>, offsets ARRAY<INT>"
    requests = rows.mapInArrow(
        partition_by_hash, f"bucket INT, hashes ARRAY<BIGINT>, {location_schema}"
    )
    responses = group_by_bucket(requests, num_buckets).applyInArrow(
        filter_unique, f"bucket INT, {location_schema}"
    )
    return group_by_bucket(responses, num_buckets).applyInArrow(
        group_by_owner, "owner BIGINT, offsets ARRAY<INT>"
    )


def _packed(hashes: np.ndarray, num_buckets: int, *columns: np.ndarray) -> list:
    """Partition by hash, returning the non-empty bucket ids and each column as a list per bucket."""
    bucket_ids, order, bounds = group_by_key(
        (hashes % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))
    )
    return [
        bucket_ids.astype(np.int32),
        *(to_arrow_lists(column[order], bounds) for column in columns),
    ]


def _deduplicate_hashes(entries: HashEntries) -> HashEntries:
    codes, hashes = pd.factorize(entries.hashes.view(np.uint64))
    representatives = np.empty(len(hashes), np.int64)
    representatives[codes] = np.arange(len(codes))
    owners = entries.owners[representatives]
    offsets = entries.offsets[representatives].astype(np.int32)
    is_other_location = (entries.owners != owners[codes]) | (
        entries.offsets != offsets[codes]
    )
    offsets[codes[is_other_location]] = _MULTIPLE_LOCATIONS
    return HashEntries(hashes, owners, offsets)
