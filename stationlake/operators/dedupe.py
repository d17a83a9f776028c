"""Deduplication to one complete row per key.

Rows are selected with an aggregation, so duplicates are combined map-side and even a heavily
duplicated key shuffles only one row per input task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ordering = Sequence[str | Column]


def _select_per_key(
    agg_fn: Callable[[Column, Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.expr(f"struct({non_key_columns})"), sort_key).alias("_chosen"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    columns = [
        f"`{name}`" if name in keys else f"_chosen.`{name}`" for name in df.columns
    ]
    return deduplicated.selectExpr(*columns, *aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, which must be non-null.

    Any ``aggregates`` are computed over all rows of the key and added as columns.
    """
    return _select_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, which must be non-null.

    Any ``aggregates`` are computed over all rows of the key and added as columns.
    """
    return _select_per_key(F.max_by, df, keys, order_by, aggregates)
