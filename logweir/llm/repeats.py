"""Exact substring deduplication using a suffix array.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs at another position, in
the same text or another. All occurrences are removed, including overlapping ones. Windows never
cross text boundaries.

Sorting one suffix per byte would shuffle on the order of a hundred times the corpus size, so the
symbols are content-defined phrases (see ``phrases``), identified by 64-bit hashes.

1. Phrases that occur only once cannot be part of a repeat and are replaced with separators.
2. The remaining suffixes are sorted with the difference cover algorithm, and the longest common
   prefixes of adjacent suffixes are computed.
3. This locates each repeat to the nearest phrase. At its boundaries, windows with a repeated core
   are compared individually, which makes the result byte-exact.

Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are
processed in overlapping segments. Duplicate rows count as repeats of each other, and ids may be
null. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from logweir.llm import arrays
from logweir.llm.corpus import (
    limit_arrow_batch_size,
    row_key,
    stored,
    materialize_lookup,
    compute_total,
)
from logweir.llm.expressions import let, null_to_empty, record
from logweir.llm.phrases import (
    GRAM_BYTES,
    WindowGeometry,
    split_into_phrases,
    classify_windows,
    find_candidate_runs,
)
from logweir.llm.sole_hashes import HashEntries, find_unique_hash_offsets
from logweir.llm.suffix_sort import longest_matches, unpack_array
from logweir.operators.skew import salted_join

WINDOWS_PER_SEGMENT = 65_536
SYMBOLS_PER_BLOCK = 100_000

# Number of phrases compared per suffix, which covers 1.5 windows on average.
# If they cover less than one window, fall back to comparing the windows directly.
DEPTH = 12


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return each row's ``doc_id``, ``removed`` spans and ``kept`` bytes of UTF-8 text.

    Spans are maximal, sorted byte ranges from ``start`` (inclusive) to ``stop`` (exclusive). They
    can split a multi-byte character; use ``make_valid_utf8`` to repair the result.
    """
    removed = materialize_lookup(find_repeated_spans(docs, min_bytes))
    rows = docs.select(
        row_key(docs).alias("row_key"), _to_utf8_bytes("text").alias("content")
    )
    spans = coalesce("removed", array().cast(removed.schema["removed"].dataType))

    def slice_content(start: Column, stop: Column) -> Column:
        return substring("content", start + 1, stop - start).cast("string")

    starts = array_prepend(spans["stop"], 0)
    kept_slices = zip_with(
        starts, array_append(spans["start"], length("content")), slice_content
    )
    kept_bytes = array_join(kept_slices, "").cast("binary").alias("kept")
    joined = rows.join(removed, "row_key", "left")
    return joined.select("row_key.doc_id", spans.alias("removed"), kept_bytes)


def find_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``removed`` spans for each ``row_key`` whose text contains a repeat."""
    if not 32 <= min_bytes <= 2**20:
        raise ValueError("repeats must be from 32 bytes to 1 MiB long")
    limit_arrow_batch_size(docs.sparkSession)
    geometry = WindowGeometry(min_bytes)
    segments = _split_into_segments(docs, geometry)
    phrases = _extract_phrases(segments, geometry)
    blocks = _build_shared_run_blocks(phrases, geometry)
    classified_ranges = _classify_window_ranges(
        blocks.join(longest_matches(blocks, DEPTH), "block"), geometry
    )

    locations = phrases.select("segment", "place")
    confirmed = classified_ranges.where("seed IS NULL").join(locations, "segment")
    boundary_windows = _find_repeated_windows(
        segments, _find_candidate_windows(classified_ranges, locations), geometry
    )
    windows = confirmed.select(boundary_windows.columns).union(boundary_windows)
    segment_start = col("place.start")
    span = record(
        start=segment_start + col("start"),
        stop=segment_start + col("stop") + (min_bytes - 1),
    )
    return windows.groupBy("place.row_key").agg(
        _merge_spans(collect_set(span)).alias("removed")
    )


def _to_utf8_bytes(text: str) -> Column:
    return null_to_empty(text).cast("binary")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by sorting starts and stops separately to find gaps."""

    def split_at_gaps(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: nvl(get(starts, i + 1) > stop, lit(True))
        )
        return _spans(merged_starts, merged_stops)

    def sort_endpoints(intervals: Column) -> Column:
        return record(
            starts=sort_array(intervals["start"]), stops=sort_array(intervals["stop"])
        )

    return let(let(spans, sort_endpoints), split_at_gaps)


def _spans(starts: Column, stops: Column) -> Column:
    return zip_with(starts, stops, lambda start, stop: record(start=start, stop=stop))


def _split_into_segments(docs: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Split texts into segments (``place``, ``content``) so that each window is in exactly one."""

    def split_content(content: Column) -> Column:
        def build_segment(start: Column) -> Column:
            size = WINDOWS_PER_SEGMENT + geometry.window - 1
            return record(start=start, content=substring(content, start + 1, size))

        last_window_start = length(content) - geometry.window
        return transform(
            sequence(lit(0), last_window_start, lit(WINDOWS_PER_SEGMENT)), build_segment
        )

    eligible_docs = docs.where(octet_length("text") >= geometry.window)
    segments = eligible_docs.select(
        row_key(docs).alias("row_key"),
        inline(let(_to_utf8_bytes("text"), split_content)),
    )
    return segments.select(struct("row_key", "start").alias("place"), "content")


def _extract_phrases(segments: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Assign each segment an id and compute the hashes (``names``) and ``sizes`` of its phrases."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in arrays.iter_text_slices(batch["content"]):
                *columns, bounds = split_into_phrases(data, bounds, geometry)
                lists = (arrays.to_arrow_lists(column, bounds) for column in columns)
                yield pa.record_batch(
                    [batch["place"][rows], *lists], ["place", "names", "sizes"]
                )

    schema = f"{segments.select('place').schema.toDDL()}, names ARRAY<BIGINT>, sizes ARRAY<INT>"
    phrases = segments.mapInArrow(split_segments, schema)
    return stored(phrases.withColumn("segment", monotonically_increasing_id()))


def _build_shared_run_blocks(phrases: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Pack runs of non-unique phrases into ``symbols`` blocks with source locations (``places``)."""

    def iter_hash_entries(batch: pa.RecordBatch) -> Iterator[HashEntries]:
        hashes, bounds = arrays.flatten_lists(batch["names"])
        segment_ids = batch["segment"].to_numpy()
        counts = np.diff(bounds)
        yield HashEntries(
            hashes, np.repeat(segment_ids, counts), arrays.ranges(0, counts)
        )

    def extract_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes, bounds = arrays.flatten_lists(batch["names"])
        unique_offsets, unique_bounds = arrays.flatten_lists(batch["sole"])
        hashes = hashes.copy()
        hashes[bounds[arrays.parent_indices(unique_bounds)] + unique_offsets] = 0
        sizes, _ = arrays.flatten_lists(batch["sizes"])
        symbols, rows, *offsets = find_candidate_runs(hashes, sizes, bounds, geometry)
        return symbols, batch["segment"].to_numpy()[rows], *offsets

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, *locations in arrays.rebatch_columns(
            map(extract_runs, batches), SYMBOLS_PER_BLOCK
        ):
            packed = [[symbols.tobytes()], [np.array(locations).tobytes()]]
            yield pa.record_batch(packed, ["symbols", "places"])

    phrase_count = compute_total(phrases, F.size("sizes"))
    unique_phrases = find_unique_hash_offsets(
        phrases.select("segment", "names"), iter_hash_entries, phrase_count
    ).toDF("segment", "sole")
    annotated = phrases.drop("place").join(unique_phrases, "segment", "left")
    blocks = annotated.mapInArrow(pack_blocks, "symbols BINARY, places BINARY")
    return stored(blocks.withColumn("block", monotonically_increasing_id()))


def _classify_window_ranges(
    matched_blocks: DataFrame, geometry: WindowGeometry
) -> DataFrame:
    """Return the ranges from ``classify_windows``. Confirmed repeats have a null ``seed``."""

    def classify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            locations = np.frombuffer(block["places"], np.int64).reshape(3, -1)
            symbols = unpack_array(block["symbols"])
            matches = unpack_array(block["matches"]).view(np.int64)
            confirmed, candidates = classify_windows(
                symbols, locations, matches, DEPTH, geometry
            )
            nulls = pa.nulls(len(confirmed["segment"]), pa.int64())
            yield pa.record_batch(
                confirmed | {"seed": nulls, "is_open": nulls.cast(pa.bool_())}
            )
            yield pa.record_batch(candidates)

    schema = "segment BIGINT, start BIGINT, stop BIGINT, seed BIGINT, is_open BOOLEAN"
    int_casts = {name: col(name).cast("int") for name in ("start", "stop")}
    return stored(
        matched_blocks.mapInArrow(classify_blocks, schema).withColumns(int_casts)
    )


def _find_candidate_windows(
    classified_ranges: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the ``ranges`` of unresolved windows and their potential matches, per segment."""
    unresolved_seeds = classified_ranges.where("is_open").select("seed").distinct()
    seeded_ranges = classified_ranges.where("seed IS NOT NULL")
    candidates = salted_join(
        seeded_ranges, unresolved_seeds, ["seed"], ["segment", "start"], "left_semi"
    )
    ranges = _merge_spans(collect_list(struct("start", "stop"))).alias("ranges")
    by_segment = candidates.groupBy("segment").agg(ranges).join(locations, "segment")
    # Two copies of a duplicate row are enough to detect that its windows repeat.
    representatives = array_distinct(array(F.min("segment"), F.max("segment"))).alias(
        "segments"
    )
    by_location = by_segment.groupBy("place").agg(
        F.max("ranges").alias("ranges"), representatives
    )
    return materialize_lookup(
        by_location.select("place", "ranges", explode("segments").alias("segment"))
    )


def _find_repeated_windows(
    segments: DataFrame, wanted: DataFrame, geometry: WindowGeometry
) -> DataFrame:
    """Return the ranges (``place``, ``start``, ``stop``) of duplicate windows in ``wanted``."""

    def extract_excerpt(span: Column) -> Column:
        size = span["stop"] - span["start"] + geometry.window - 1
        return record(
            start=span["start"], content=substring("content", span["start"] + 1, size)
        )

    def iter_hash_entries(batch: pa.RecordBatch) -> Iterator[HashEntries]:
        segment_ids = batch["segment"].to_numpy()
        starts = batch["start"].to_numpy()
        for rows, data, bounds in arrays.iter_text_slices(batch["content"]):
            counts = np.diff(bounds) - geometry.window + 1
            gram_hashes = arrays.mix64(arrays.uint64_windows(data))
            hashes = arrays.hash_windows(gram_hashes, geometry.window, GRAM_BYTES)
            hashes = hashes[arrays.ranges(bounds[:-1], counts)]
            offsets = arrays.ranges(starts[rows], counts)
            yield HashEntries(hashes, np.repeat(segment_ids[rows], counts), offsets)

    joined = segments.join(wanted, "place")
    excerpts = stored(
        joined.select("segment", inline(transform("ranges", extract_excerpt)))
    )
    window_count = compute_total(wanted.select(inline("ranges")), expr("stop - start"))
    unique_windows = find_unique_hash_offsets(
        excerpts, iter_hash_entries, window_count
    ).toDF("segment", "sole")
    annotated = wanted.join(unique_windows, "segment", "left")

    unique_offsets = coalesce("sole", array().cast("ARRAY<INT>"))
    starts = sort_array(
        concat("ranges.start", transform(unique_offsets, lambda offset: offset + 1))
    )
    stops = sort_array(concat("ranges.stop", unique_offsets))
    repeated = F.filter(
        _spans(starts, stops), lambda span: span["start"] < span["stop"]
    )
    return annotated.select("place", inline(repeated))
