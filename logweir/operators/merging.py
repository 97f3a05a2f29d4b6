"""Incremental table merges that rewrite only the affected partitions."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from logweir.session import temporary_settings
from logweir.sources.table import LoadId, Table

# The cache is read twice and then dropped, so skip compression and coalesce small partitions.
_TEMP_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache rows for several writes. Lineage is kept, so lost blocks are recomputed."""
    with temporary_settings(rows.sparkSession, _TEMP_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as date or topic.

    Dates are returned as strings, since a faulty clock can produce years outside Python's range.
    """
    values = rows.select(column).toDF("value").distinct()
    if values.dtypes == [("value", "date")]:
        values = values.selectExpr("string(value)")
    return [row[0] for row in values.collect()]


@contextmanager
def touched(table: Table, rows: DataFrame, column: Column | str) -> Iterator[list]:
    """Cache ``rows`` and yield the partition dates to look up in the table.

    An empty table yields an empty list, so the initial load skips the cache and the extra scan.
    """
    if table.is_empty():
        yield []
    else:
        with cached(rows):
            yield distinct_values(rows, column)


def merge_totals(
    table: Table,
    delta: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
    load_id: LoadId,
) -> None:
    """Merge aggregated rows into a table, skipping loads that were already applied.

    ``measures`` maps each value column to the aggregate function that merges it. The table's other
    columns form the merge key.
    """
    if table.holds(load_id):
        return
    keys = [column for column in table.columns if column not in measures]
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    changes = delta.selectExpr(*table.columns)
    with touched(table, changes, table.partition_by) as partitions:
        table.rewrite(
            partitions,
            lambda existing: existing.unionByName(changes)
            .groupBy(*keys)
            .agg(*agg_exprs),
            load_id,
        )
