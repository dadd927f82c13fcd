"""Prefix scans over an arrival order, distributed.

``max(value) over (order by seq rows between unbounded preceding and 1 preceding)`` over a
whole table would put every row in one task. Instead the sequence range is cut into
equal-width blocks sized from the row count, each block is scanned in its own task, and only
the per-block maxima (one row per block, so their number is bounded by
``rows / rows_per_block + 1``) are scanned in order and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               rows_per_block: int = 1_000_000, keys: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique and non-NULL. NULL values are ignored; the first row (and
    rows preceded only by NULL values) get NULL. ``keys`` may give the same rows before costly
    columns were added; it is only counted.
    """
    # One scalar subquery (a single small aggregate job over the order column).
    stats = (df if keys is None else keys).agg(F.struct(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                            F.count(F.lit(1)).alias("n"))).scalar()
    lo, hi, n = stats.getField("lo"), stats.getField("hi"), stats.getField("n")
    blocks = F.greatest(F.lit(1), F.ceil(n / F.lit(float(rows_per_block))))
    width = F.greatest(F.lit(1), F.ceil((hi - lo + 1) / blocks))
    blocked = df.withColumn("_block", F.floor((F.col(order_col) - lo) / width))

    in_block = Window.partitionBy("_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_local", F.max(value_col).over(in_block))

    block_max = blocked.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    # One row per block: this ordered scan is over a table of bounded size.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("_block", F.max("_bmax").over(earlier).alias("_carry"))

    return (scanned.join(F.broadcast(carried), "_block", "left")
            .withColumn(out_col, F.greatest("_local", "_carry"))
            .drop("_block", "_local", "_carry"))
