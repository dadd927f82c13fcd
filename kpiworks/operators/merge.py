"""Keyed merges that return the new version of a table.

Plain Parquet has no ``MERGE INTO``, so each merge is a pure function of the current table
and a batch: a join on the key with presence flags, then one ``select`` choosing each column's
value. The caller writes the result to a new location and repoints readers (see
``kpiworks.sources.versions``). All merges are idempotent: applying a batch twice gives the
same table as applying it once. NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nonkey(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str] | None = None,
                 stamp: dict[str, Column] | None = None) -> DataFrame:
    """Matched keys take ``update_cols`` from the source (NULL overwrites; all non-key columns
    by default); unmatched source rows are inserted; target rows absent from the source stay.

    ``stamp`` maps columns to values written on every updated or inserted row (a load time).
    The source must hold one row per key.
    """
    cols = _nonkey(target, keys)
    update = set(cols if update_cols is None else update_cols)
    stamp = stamp or {}
    t = target.withColumn("_in_t", F.lit(True))
    s = source.select(*keys, *[c for c in cols if c in source.columns]).withColumn("_in_s", F.lit(True))
    j = t.alias("t").join(s.alias("s"), list(keys), "full_outer")
    out = [F.col(k) for k in keys]
    for c in cols:
        if c in stamp:
            v = F.when(F.col("_in_s"), stamp[c]).otherwise(F.col(f"t.{c}"))
        elif c in update and c in source.columns:
            v = F.when(F.col("_in_s"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        elif c in source.columns:
            v = F.when(F.col("_in_t"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        else:
            v = F.col(f"t.{c}")
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(*out).select(*target.columns)


def replace_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key occurs in the source, then add all source rows.

    Keys compare NULL-safely here (a NULL key part is a value of the key), so replacing with
    the same source twice gives the same table.
    """
    src = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys]).distinct()
    cond = [target[k].eqNullSafe(src[f"_src_{k}"]) for k in keys]
    kept = target.join(src, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_new_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only: add keys (non-NULL) not yet in the target; existing rows never change."""
    new = (source.select(*keys).dropna(subset=list(keys)).distinct()
           .join(target.select(*keys), list(keys), "left_anti"))
    return target.unionByName(new, allowMissingColumns=True)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (the last write wins)."""
    cols = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*cols), order).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, "_last.*")


def upsert_attributes(target: DataFrame, source: DataFrame, keys: Sequence[str],
                      attrs: Sequence[str], order: str) -> DataFrame:
    """Set only ``attrs`` on the items named by the source (the last row per key wins); other
    attributes of existing items are kept, missing items are created."""
    batch = latest_per_key(source.select(*keys, *attrs, order), keys, order)
    return merge_upsert(target, batch, keys, update_cols=attrs)


def put_items(target: DataFrame, source: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Replace whole items (the last write per key wins)."""
    return replace_by_key(target, latest_per_key(source, keys, order).select(*target.columns),
                          keys)


def assign_surrogate_keys(existing: DataFrame, new_rows: DataFrame, id_col: str,
                          range_col: Column, order: Sequence[str]) -> DataFrame:
    """Give ``new_rows`` unique ids above the existing maximum, deterministically.

    Rows are numbered inside ranges (``range_col``, for example a hash bucket of the key),
    each in its own task, and each range is offset by the counts of the ranges before it; only
    the per-range counts (one row per range, so the range count bounds them) are scanned in
    order and broadcast. Existing ids never change.
    """
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    ranged = new_rows.withColumn("_range", range_col)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col("_range").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_range").alias("_orange"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order)
    # One row per range, so the broadcast side is bounded by the number of ranges.
    return (ranged.withColumn("_rn", F.row_number().over(within))
            .join(F.broadcast(offsets), F.col("_range").eqNullSafe(F.col("_orange")))
            .withColumn(id_col, (start + F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_range", "_orange", "_rn", "_offset"))


def merge_audited(target: DataFrame, source: DataFrame, keys: Sequence[str], audit_col: str,
                  now: Column) -> DataFrame:
    """``merge_upsert`` that stamps ``now`` into ``audit_col`` on updated and inserted rows."""
    return merge_upsert(target, source, keys, stamp={audit_col: now})


def update_existing(target: DataFrame, patch: DataFrame, keys: Sequence[str], order: str,
                    fields: Sequence[str]) -> DataFrame:
    """Overlay patch fields on existing items; patches of unknown keys are ignored.

    A patch supplies a field when it is non-NULL; per key and field the supplying patch with
    the greatest ``order`` wins. Items without a patch stay as they are.
    """
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(order))).alias(f"_p_{f}")
            for f in fields]
    latest = patch.groupBy(*keys).agg(*aggs)
    joined = target.join(latest, list(keys), "left")
    return joined.select(*[F.coalesce(F.col(f"_p_{c}"), F.col(c)).cast(target.schema[c].dataType)
                           .alias(c) if c in fields else F.col(c) for c in target.columns])
