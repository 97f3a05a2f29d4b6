"""Running values over ordered groups, without ever giving one task a large group.

A window partitioned by client address would send a gateway's requests to a single task. Here each
group is cut into consecutive pieces. Windows run within a piece, and one summary row per piece
carries the running values on to the later pieces.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    greatest,
    isnotnull,
    least,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# A piece spans at most 2 ** PIECE_BITS values of the order column.
PIECE_BITS = 16

# For an order of several columns, groups are cut at about every so many rows, and in very large
# tables at as many rows as the last level has. Each level divides the pieces of the one before.
ROWS_PER_FENCE = 2**14
FENCES_BY_LEVEL = (2**7, 2**14)


class Fold(NamedTuple):
    """A value to aggregate, and how to join the aggregates of two stretches of rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """The sum; 0 over no rows."""
    return Fold(value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))


def max_fold(value: Column) -> Fold:
    """The greatest value. Of a struct that starts with the order column: the previous row."""
    return Fold(value, F.max, greatest)


def lowest(value: Column) -> Fold:
    """The least value."""
    return Fold(value, F.min, least)


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    piece: Column | None = None,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, taken over the group's rows that come strictly before each row.

    ``order`` must be unique within a group. If it is an integer, such as an offset or a position,
    that bounds the size of the default pieces. Otherwise pass a ``piece`` that rises with it.
    Keys and order must not be null.
    """
    pieces = rows.withColumn(
        "piece", shiftright(order, PIECE_BITS) if piece is None else piece
    )
    # The join below implies this test for the summaries only. With it on both sides, they read
    # the same plan and share its shuffles.
    pieces = pieces.where(
        " AND ".join(f"{key} IS NOT NULL" for key in ("piece", *keys))
    )
    before = (Window.unboundedPreceding, -1)
    earlier_rows = (
        Window.partitionBy("piece", *keys).orderBy(order).rowsBetween(*before)
    )
    earlier_pieces = Window.partitionBy(*keys).orderBy("piece").rowsBetween(*before)

    summaries = pieces.groupBy("piece", *keys).agg(
        *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
    )
    carried = [
        f.aggregate(col(n)).over(earlier_pieces).alias(n) for n, f in folds.items()
    ]
    is_continued = F.count("*").over(earlier_pieces) > 0
    carries = summaries.select(
        "piece", *keys, when(is_continued, struct(*carried)).alias("carry")
    ).where(isnotnull("carry"))

    within = {
        name: fold.aggregate(fold.value).over(earlier_rows)
        for name, fold in folds.items()
    }
    whole = {
        name: fold.combine(col("carry")[name], col(name))
        for name, fold in folds.items()
    }
    joined = pieces.withColumns(within).join(carries, ["piece", *keys], "left")
    return joined.withColumns(whole).drop("piece", "carry")


def with_range_buckets(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], like: DataFrame
) -> DataFrame:
    """Add ``sort_key``, the order as one struct, and a ``piece`` that rises with it.

    A bounded sample of rows, chosen by hash, serves as fences. A group has fences in proportion to
    its rows, wherever those crowd together, and most groups have none.
    """
    sort_key = struct(*order).alias("sort_key")
    group = xxhash64(*keys).alias("cell")
    lot = xxhash64(*keys, *order).alias("lot")
    drawn = like.select(group, sort_key, lot).where(col("lot") % ROWS_PER_FENCE == 0)
    # Behind a shuffle, the sample is drawn once for all its uses.
    fences = (
        drawn.orderBy("lot", "sort_key").limit(FENCES_BY_LEVEL[-1]).repartition("cell")
    )

    def narrowed(located: DataFrame, level: DataFrame) -> DataFrame:
        passed = expr(
            "if(fences IS NULL, 0, size(filter(fences, fence -> fence < sort_key)))"
        )
        stepped = located.join(level, "cell", "left").withColumn("passed", passed)
        inner = {
            "cell": xxhash64("cell", "passed"),
            "piece": expr("piece * 65536 + passed"),
        }
        return stepped.withColumns(inner).select(*located.columns)

    start = expr("0L AS piece")
    rows = rows.select("*", group, sort_key, start)
    fences = fences.select("*", start)
    for count in FENCES_BY_LEVEL:
        chosen = fences.orderBy("lot", "sort_key").limit(count)
        level = broadcast(
            chosen.groupBy("cell").agg(collect_set("sort_key").alias("fences"))
        )
        rows = narrowed(rows, level)
        fences = narrowed(fences, level)
    return rows.drop("cell")


def with_preceding_by(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    like: DataFrame | None = None,
    **folds: Fold,
) -> DataFrame:
    """``with_preceding`` for an order of several columns, all ascending.

    Pieces are fitted to ``like``, if given: a table that is cheaper to read and has much the same
    rows. The result does not depend on it.
    """
    pieces = with_range_buckets(rows, keys, order, rows if like is None else like)
    return with_preceding(pieces, keys, "sort_key", col("piece"), **folds).drop(
        "sort_key"
    )
