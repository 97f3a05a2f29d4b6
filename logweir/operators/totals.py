"""Add group aggregates to each row when groups are too large for a window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

NUM_SALT_BUCKETS = 4096


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add a group aggregate for each ``name=(agg_func, value)``. Supports sum, min and max.

    Groups are salted by a hash of ``spread_by``. Only a group's per-salt subtotals are shuffled to
    a single task, and the results are joined back on key and salt.
    """
    salted = rows.withColumn("salt", pmod(F.hash(*spread_by), lit(NUM_SALT_BUCKETS)))
    subtotals = salted.groupBy("salt", *keys).agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    window = Window.partitionBy(*keys)
    total_cols = {
        name: agg_func(name).over(window)
        for name, (agg_func, _) in aggregations.items()
    }
    return salted.join(subtotals.withColumns(total_cols), ["salt", *keys]).drop("salt")
