"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering based on it.

Text is split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its
set of 64-bit shingle hashes; a text with too few words forms a single shingle. Documents with
identical sets share one row of the document-by-shingle matrix. Rows with too many globally unique
shingles cannot reach the threshold and are pruned, which eliminates most rows. The rest go into a
blocked sparse product (see ``sparse_product``). No other candidates are pruned.

Null, empty and blank texts have an empty set and match nothing. Null ids sort last. Duplicate rows
are reported individually, match each other, and are kept once. Texts may have any length. Other
columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    zeroifnull,
)

from logweir.llm import arrays
from logweir.llm.corpus import (
    first_row_key,
    select_kept_rows,
    limit_arrow_batch_size,
    row_key,
    stored,
    materialize_lookup,
    compute_total,
)
from logweir.llm.sole_hashes import HashEntries, find_unique_hash_offsets
from logweir.llm.sparse_product import (
    resolve_components,
    find_spanning_edges,
    min_overlap,
    find_similar_pairs,
)
from logweir.operators.skew import salted_join

_SET_KEY_COLUMNS = ["size", "digest", "digest2"]


def find_near_copies(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``class_id`` per row.

    Documents are linked if their similarity is at least the threshold. ``component_id`` is the
    smallest id in the connected component, and ``class_id`` is the smallest id with an identical
    shingle set.
    """
    min_similarity = _checked(words, threshold)
    signatures = _compute_set_signatures(docs, words)
    classes = _group_identical_sets(signatures)
    forest = find_similar_pairs(
        _find_candidate_sets(docs, classes, words, min_similarity), min_similarity
    )
    link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
    return _with_representatives(
        signatures, classes.join(link_counts, "node", "left"), forest
    ).selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "keeper.doc_id AS component_id",
        "nvl(count - 1, 0) + nvl(links, 0) AS n_links",
        "nvl(leader, row_key).doc_id AS class_id",
    )


def drop_near_copies(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all columns unchanged.

    Components are the same as in ``find_near_copies``. Links are not counted, so the cost is
    roughly linear rather than quadratic in the size of a near-duplicate cluster.
    """
    min_similarity = _checked(words, threshold)
    signatures = _compute_set_signatures(docs, words)
    classes = _group_identical_sets(signatures)
    forest = find_spanning_edges(
        _find_candidate_sets(docs, classes, words, min_similarity), min_similarity
    )
    rows = _with_representatives(signatures, classes, forest).selectExpr(
        "row_key", "row_key = keeper AS kept"
    )
    return select_kept_rows(
        docs, rows.groupBy("row_key", "kept").agg(count("*").alias("copies"))
    )


def shingle_sets(
    data: np.ndarray, bounds: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and their per-text bounds."""
    hashes, bounds = arrays.hash_tokens(
        arrays.ascii_lower(data), bounds, ~arrays.is_space(data)
    )
    lengths = np.diff(bounds)
    padding = np.where(lengths > 0, np.maximum(words - lengths, 0), 0)
    padded = np.insert(hashes, np.repeat(bounds[1:], padding), 0)
    counts = np.maximum(lengths + padding - words + 1, 0)
    starts = arrays.ranges(arrays.sizes_to_bounds(lengths + padding)[:-1], counts)
    shingles = arrays.hash_windows(padded, words)[starts]
    bounds = arrays.sizes_to_bounds(counts)
    is_first = ~pd.Index(
        shingles + arrays.parent_indices(bounds).view(np.uint64)
    ).duplicated()
    return shingles[is_first], arrays.sizes_to_bounds(is_first)[bounds]


def _checked(words: int, threshold: float) -> Fraction:
    """Validate the arguments and return the threshold as a fraction.

    Using a fraction ensures that a similarity equal to the threshold is never lost to rounding.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold lies above 0 and up to 1"
        )
    return min_similarity


def _compute_set_signatures(docs: DataFrame, words: int) -> DataFrame:
    """Compute each row's shingle set ``size`` and 128-bit digest (``digest`` and ``digest2``)."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in arrays.iter_text_slices(batch["text"]):
                shingles, bounds = shingle_sets(data, bounds, words)
                digests = (
                    _hash_shingle_sets(hashes, bounds)
                    for hashes in (shingles, arrays.mix64(shingles))
                )
                columns = [batch["row_key"][rows], np.diff(bounds), *digests]
                yield pa.record_batch(columns, ["row_key", "size", "digest", "digest2"])

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    schema = f"{texts.select('row_key').schema.toDDL()}, size BIGINT, digest BIGINT, digest2 BIGINT"
    return stored(texts.mapInArrow(compute_signatures, schema))


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return the ``node`` id, first row (``leader``) and ``count`` per distinct non-empty set."""
    classes = (
        signatures.where("size > 0")
        .groupBy(*_SET_KEY_COLUMNS)
        .agg(first_row_key("row_key").alias("leader"), count("*").alias("count"))
    )
    return stored(classes.withColumn("node", monotonically_increasing_id()))


def _hash_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return arrays.list_sums(shingles, bounds).view(np.int64)


def _find_candidate_sets(
    docs: DataFrame, classes: DataFrame, words: int, min_similarity: Fraction
) -> DataFrame:
    """Return the classes with enough shared shingles to match, with their sets as ``columns``."""

    def iter_hash_entries(batch: pa.RecordBatch) -> Iterator[HashEntries]:
        for _, data, bounds in arrays.iter_text_slices(batch["text"]):
            shingles, bounds = shingle_sets(data, bounds, words)
            set_digests = np.repeat(
                _hash_shingle_sets(shingles, bounds), np.diff(bounds)
            )
            yield HashEntries(shingles, set_digests, np.zeros(len(shingles), np.int32))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in arrays.iter_text_slices(batch["text"]):
                shingle_lists = arrays.to_arrow_lists(
                    *shingle_sets(data, bounds, words)
                )
                yield batch.drop_columns("text")[rows].append_column(
                    "columns", shingle_lists
                )

    unique_offsets = find_unique_hash_offsets(
        docs.select("text"), iter_hash_entries, compute_total(classes, "size")
    )
    unique_counts = unique_offsets.selectExpr(
        "owner AS digest", "size(offsets) AS unshared"
    )
    can_match = col("size") - zeroifnull("unshared") >= min_overlap(min_similarity)
    # Classes whose 64-bit digests collide would have been counted as one, so do not prune them.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    flagged = classes.join(unique_counts, "digest", "left").withColumn(
        "is_in", can_match | has_collision
    )
    candidates = materialize_lookup(
        flagged.where("is_in").select("leader", "node", "size", "count")
    )

    texts = docs.select(row_key(docs).alias("leader"), "text").join(
        candidates, "leader"
    )
    schema = "node BIGINT, size BIGINT, count BIGINT, columns ARRAY<BIGINT>"
    return stored(
        texts.drop("leader")
        .dropDuplicates(["node"])
        .mapInArrow(shingle_batches, schema)
    )


def _with_representatives(
    signatures: DataFrame, classes: DataFrame, forest: DataFrame
) -> DataFrame:
    """Join each row to its class and to the representative (``keeper``) of its component."""
    components = stored(
        classes.select("node", "leader").join(resolve_components(forest), "node")
    )
    representatives = components.groupBy("component").agg(
        first_row_key("leader").alias("keeper")
    )
    components = salted_join(
        components.drop("leader"), representatives, ["component"], ["node"]
    )
    resolved_classes = classes.join(components, "node", "left")
    rows = salted_join(
        signatures, resolved_classes, _SET_KEY_COLUMNS, ["row_key"], "left"
    )
    return rows.withColumn("keeper", coalesce("keeper", "leader", "row_key"))
