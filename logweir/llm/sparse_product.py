"""Set similarity self-join, computed by multiplying a sparse binary matrix by its transpose.

Rows are partitioned into blocks so that likely matches are co-located. All overlaps within a block
are counted. Each row also probes every lower-numbered block that could contain a match. These
blocks are selected by prefix and positional filtering: with columns ordered by ascending frequency,
two similar rows must share a column in their prefixes, and the later their first shared column,
the tighter the upper bound on each other's size (Xiao et al., 2008).

Each tile of the product has a bounded number of rows on both sides. It emits each row's link count
and a spanning forest of the links, never the pairs themselves. When only the connected components
are needed, ``find_spanning_edges`` skips tiles whose rows are already connected.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from logweir.llm import arrays
from logweir.llm.corpus import choose_group_count, stored, compute_total
from logweir.operators.graphs import connected_components
from logweir.operators.skew import salted_join

# Target number of entries per block. Each row counts as at least MIN_ROW_ENTRIES.
BLOCK_ENTRIES = 2**18
MIN_ROW_ENTRIES = 2**9

# Use dense multiplication for columns that contribute to more than this fraction of a tile's cells.
_DENSE_SHARE = 1 / 128
_DENSE_COLUMNS_PER_BATCH = 1024
_SPARSE_PRODUCTS_PER_BATCH = 2**20


class Incidence(NamedTuple):
    """A sparse binary matrix with ``height`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def only(self, column_mask: np.ndarray) -> "Incidence":
        """Return the entries in the columns selected by ``column_mask``."""
        entry_mask = column_mask[self.columns]
        return Incidence(self.rows[entry_mask], self.columns[entry_mask], self.height)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns, which must be sorted, as a dense matrix."""
        in_range = (self.columns >= columns[0]) & (self.columns <= columns[-1])
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows[in_range], np.searchsorted(columns, self.columns[in_range])
        ] = 1
        return matrix


def count_overlaps(left: Incidence, right: Incidence, width: int) -> np.ndarray:
    """Count the columns shared by each pair of rows, i.e. ``left @ right.T``."""
    counts = np.zeros((left.height, right.height), np.int64)
    right_counts = np.bincount(right.columns, minlength=width)
    products = np.bincount(left.columns, minlength=width) * right_counts
    is_dense = products > max(counts.size * _DENSE_SHARE, 4)

    dense_columns = np.flatnonzero(is_dense)
    dense_left = left.only(is_dense)
    dense_right = right.only(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMNS_PER_BATCH):
        columns = dense_columns[start : start + _DENSE_COLUMNS_PER_BATCH]
        counts += (dense_left.dense(columns) @ dense_right.dense(columns).T).astype(
            np.int64
        )

    left = left.only(~is_dense & (products > 0))
    rows_by_column = right.rows[np.argsort(right.columns)]
    column_starts = arrays.sizes_to_bounds(right_counts)
    for batch in arrays.slice_by_budget(
        right_counts[left.columns], _SPARSE_PRODUCTS_PER_BATCH
    ):
        columns = left.columns[batch]
        right_rows = rows_by_column[
            arrays.ranges(column_starts[columns], right_counts[columns])
        ]
        cells = (
            np.repeat(left.rows[batch], right_counts[columns]) * right.height
            + right_rows
        )
        np.add.at(counts.ravel(), cells, 1)
    return counts


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Link sets whose Jaccard similarity is at least ``threshold``.

    ``sets`` is a materialized table of ``node``, its distinct ``columns``, their number ``size``
    and the ``count`` of documents it represents. Each linked node has one or more result rows,
    each connecting it to a ``root``. Their ``links`` sum to the number of documents linked to it.
    """
    matrix = stored(_with_blocks(_filter_by_shared_columns(sets, threshold), sets))
    return _product(
        matrix, _find_candidate_blocks(matrix, col("block"), threshold), threshold
    )


def find_spanning_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node`` to ``root`` edges that give the same components as ``find_similar_pairs``.

    The first pass multiplies each block by itself and a few probe rows, which connects most of each
    cluster of similar sets. In the second pass, a row probes only blocks that could contain a match
    in a lower-numbered component. This finds every link between two components, at a cost roughly
    linear rather than quadratic in cluster size.
    """
    matrix = stored(_with_blocks(_filter_by_shared_columns(sets, threshold), sets))
    initial_edges = _product(matrix, _select_probe_rows(matrix), threshold)
    components = stored(resolve_components(initial_edges))
    with_components = matrix.join(components, "node", "left")
    candidate_blocks = _find_candidate_blocks(
        with_components, coalesce("component", "node"), threshold
    )
    cross_block_edges = _product(
        matrix, candidate_blocks, threshold, within_blocks=False
    )
    return components.selectExpr("node", "component AS root").union(
        cross_block_edges.select("node", "root")
    )


def resolve_components(forest: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by node-to-``root`` edges."""
    return connected_components(forest.selectExpr("node AS src", "root AS dst"))


def min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap that a set of ``size`` elements needs to reach ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _row_weight() -> Column:
    return greatest("size", lit(MIN_ROW_ENTRIES))


def _filter_by_shared_columns(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep rows with enough shared columns, listing them in ``entries`` by ascending frequency.

    The first column shared with any matching row is among the first ``prefix`` entries.
    """
    exploded = sets.select("node", explode("columns").alias("column"))
    frequencies = stored(exploded.groupBy("column").count().where("count > 1"))
    shared = salted_join(exploded, frequencies, ["column"], ["node"], sizes=frequencies)
    entries = sort_array(collect_list(struct("count", "column"))).alias("entries")
    rows = shared.repartition("node").groupBy("node").agg(entries)
    prefix_length = F.size("entries") - min_overlap(threshold) + 1
    with_sizes = rows.join(sets.drop("columns"), "node")
    return with_sizes.withColumn("prefix", prefix_length.cast("int")).where(
        "prefix > 0"
    )


def _with_blocks(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each row a ``block`` by its first frequent prefix column, salted to limit skew."""
    num_blocks = choose_group_count(
        rows.sparkSession, compute_total(sets, _row_weight()), BLOCK_ENTRIES
    )
    frequent_entries = "filter(slice(entries, 1, prefix), e -> 2 * e.count >= entries[prefix - 1].count)"
    num_salts = ceil(col("home.count") * _row_weight() / BLOCK_ENTRIES)
    block = pmod(
        xxhash64("home.column", pmod(F.hash("node"), num_salts)), lit(num_blocks)
    )
    return rows.withColumn("home", expr(frequent_entries)[0]).select(
        "node",
        "size",
        "count",
        "prefix",
        expr("entries.column AS columns"),
        block.alias("block"),
    )


def _select_probe_rows(matrix: DataFrame) -> DataFrame:
    """Where rows in a block share a prefix column, pick one to probe the lowest such block."""
    prefix_entries = matrix.selectExpr(
        "node", "size", "block", "explode(slice(columns, 1, prefix)) AS column"
    )
    representatives = prefix_entries.groupBy("column", "block").agg(
        F.min("node").alias("node"),
        min_by("size", "node").alias("size"),
        count("*").alias("n"),
    )
    min_block = F.min("block").over(Window.partitionBy("column"))
    probes = (
        representatives.where("n > 1")
        .withColumn("lowest", min_block)
        .where("lowest < block")
    )
    return probes.selectExpr("node", "size", "lowest AS block").distinct()


def _find_candidate_blocks(
    matrix: DataFrame, rank: Column, threshold: Fraction
) -> DataFrame:
    """Pair each ``node`` with every other ``block`` that could contain a lower-ranked match."""
    numerator, denominator = threshold.as_integer_ratio()
    prefix_entries = matrix.withColumn("rank", rank).selectExpr(
        *("node", "size", "block", "rank", "CAST(size(columns) AS BIGINT) AS shared"),
        "posexplode(slice(columns, 1, prefix)) AS (place, column)",
    )
    # Upper bound on the size of a matching row if this is the first column they share.
    max_match_size = expr(
        f"(shared - place) * {numerator + denominator} div {numerator} - size"
    )
    prefix_entries = prefix_entries.withColumn("reach", max_match_size).drop(
        "shared", "place"
    )
    by_block = prefix_entries.groupBy("column", "block").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.min("rank").alias("rank"),
    )
    block_stats = collect_list(struct("block", "size", "reach", "rank")).alias("hosts")
    by_column = by_block.groupBy("column").agg(
        block_stats, F.min("rank").alias("lowest")
    )
    cross_block_columns = by_column.where("size(hosts) > 1")

    is_candidate = (
        "h.rank < rank AND h.block <> block AND h.size <= reach AND size <= h.reach"
    )
    candidate_blocks = expr(f"filter(hosts, h -> {is_candidate}).block")
    distinct_blocks = array_distinct(flatten(collect_set(sort_array(candidate_blocks))))
    joined = salted_join(
        prefix_entries, cross_block_columns, ["column"], ["node"]
    ).where("rank > lowest")
    by_node = joined.groupBy("node", "size").agg(distinct_blocks.alias("blocks"))
    return by_node.select("node", "size", explode("blocks").alias("block"))


def _product(
    matrix: DataFrame,
    visits: DataFrame,
    threshold: Fraction,
    within_blocks: bool = True,
) -> DataFrame:
    """Find links between each block and its probe rows (``visits``), and optionally within it."""
    visits = stored(visits)
    first_tile = 0 if within_blocks else 1
    tile_counts = visits.groupBy("block").agg(
        ceil(F.sum(_row_weight()) / BLOCK_ENTRIES).alias("tiles")
    )
    probe_rows = salted_join(visits, tile_counts, ["block"], ["node"]).selectExpr(
        "node",
        "block",
        f"{first_tile} + pmod(xxhash64(node), tiles) AS tile",
        "false AS is_host",
    )
    tile_expr = (
        f"explode(sequence({first_tile}, {first_tile} + nvl(tiles, 1) - 1)) AS tile"
    )
    build_rows = matrix.join(tile_counts, "block", "left" if within_blocks else "inner")
    build_rows = build_rows.selectExpr("node", "block", tile_expr, "true AS is_host")
    rows = build_rows.union(probe_rows).join(
        matrix.select("node", "size", "count", "columns"), "node"
    )

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile.sort_by("node"), threshold)

    schema = "node BIGINT, root BIGINT, links BIGINT"
    return stored(rows.groupBy("block", "tile").applyInArrow(multiply_tile, schema))


def _find_edges_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match probe rows against build rows (``is_host``). Tile 0 also self-joins the build rows."""
    nodes, sizes, counts = (tile[name].to_numpy() for name in ("node", "size", "count"))
    is_build = tile["is_host"].to_numpy()
    is_probe = ~is_build | (tile["tile"].to_numpy() == 0)
    columns, bounds = arrays.flatten_lists(tile["columns"])
    distinct_columns, columns = np.unique(columns, return_inverse=True)
    row_indices = arrays.parent_indices(bounds)

    def select_rows(row_mask: np.ndarray) -> Incidence:
        entry_mask = row_mask[row_indices]
        return Incidence(
            (np.cumsum(row_mask) - 1)[row_indices[entry_mask]],
            columns[entry_mask],
            int(row_mask.sum()),
        )

    overlaps = count_overlaps(
        select_rows(is_probe), select_rows(is_build), len(distinct_columns)
    )
    numerator, denominator = threshold.as_integer_ratio()
    scaled_min_overlaps = numerator * np.add.outer(sizes[is_probe], sizes[is_build])
    left, right = np.nonzero(
        overlaps * (numerator + denominator) >= scaled_min_overlaps
    )
    left = np.flatnonzero(is_probe)[left]
    right = np.flatnonzero(is_build)[right]
    is_canonical_pair = ~is_build[left] | (left < right)
    left = left[is_canonical_pair]
    right = right[is_canonical_pair]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, counts[right])
    np.add.at(link_counts, right, counts[left])
    roots = nodes[_min_connected_vertex(left, right, len(nodes))]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _min_connected_vertex(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` vertices, return the smallest vertex in its connected component."""
    roots = np.arange(size)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
