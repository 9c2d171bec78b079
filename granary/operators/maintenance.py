"""Table maintenance as pure functions: each returns the new table state.

Parquet tables cannot be updated in place, so an update, delete or merge builds the
next state lazily and the caller writes it to a new location (never over the path
the same plan reads). Merges are full outer joins with presence markers; the four
upsert flavours differ only in the match key, null handling and key stability.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.keys import surrogate_key


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Rows where ``predicate`` is true take the assigned values; everything else is unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    new = {c: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(_c(c)).cast(df.schema[c].dataType)
           for c, v in assignments.items()}
    return df.withColumns(new)


def update_from(df: DataFrame, source: DataFrame, on: Sequence[str],
                assignments: Mapping[str, str]) -> DataFrame:
    """Joined update: matched rows take ``source`` columns (target column -> source column).

    Unmatched rows keep their values. ``source`` must hold one row per key.
    """
    src = source.select(*[_c(k) for k in on],
                        *[_c(s).alias(f"_src_{t}") for t, s in assignments.items()],
                        F.lit(True).alias("_matched"))
    joined = df.join(src, list(on), "left")
    out = joined.withColumns({t: F.when(F.col("_matched"), F.col(f"_src_{t}")).otherwise(_c(t))
                              for t in assignments})
    return out.select(*[_c(c) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """(key, rows) for every key value on more than one row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def _latest_source(source: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    rest = [c for c in source.columns if c not in [key, *order_by]]
    packed = F.struct(*[_c(c) for c in [*order_by, *rest]])
    picked = source.groupBy(key).agg(F.max(packed).alias("_s"))
    return picked.select(key, *[F.col("_s").getField(c).alias(c) for c in [*order_by, *rest]])


def merge(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str],
          on_match: Sequence[str] | None = None, insert_columns: Sequence[str] | None = None) -> DataFrame:
    """Type 1 merge: matches take the source values (nulls included), new keys are inserted.

    ``source`` must hold one row per key. ``on_match`` restricts which ``columns`` a
    match overwrites (insert-or-update with its own assignment list); ``insert_columns``
    are the columns a new row takes from the source (others null). Target rows without
    a source row are kept unchanged.
    """
    on_match = list(columns if on_match is None else on_match)
    insert_columns = list(columns if insert_columns is None else insert_columns)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.select(key, *[_c(c).alias(f"_src_{c}") for c in columns]).withColumn("_in_source", F.lit(True))
    joined = t.join(s, key, "full_outer")
    both = F.col("_in_target") & F.col("_in_source")
    only_source = F.col("_in_target").isNull()
    out = []
    for c in target.columns:
        if c == key:
            out.append(_c(key))
            continue
        value = _c(c)
        if c in on_match:
            value = F.when(both, F.col(f"_src_{c}")).otherwise(value)
        if c in insert_columns:
            value = F.when(only_source, F.col(f"_src_{c}")).otherwise(value)
        else:
            value = F.when(only_source, F.lit(None)).otherwise(value)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def merge_latest(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                 order_by: Sequence[str], **kwargs) -> DataFrame:
    """:func:`merge` with the source reduced to each key's latest change in ``order_by``."""
    latest = _latest_source(changes.select(key, *order_by, *columns), key, order_by)
    return merge(target, latest, key, columns, **kwargs)


def upsert_non_null(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                    order_by: Sequence[str]) -> DataFrame:
    """Upsert where supplied nulls never overwrite: each column takes its latest non-null change.

    Per key and column, ``max_by`` over the non-null values picks the latest supplied
    value in one aggregate (combined map-side), then ``coalesce`` falls back to the target.
    """
    order = F.struct(*[_c(c) for c in order_by])
    latest = changes.groupBy(key).agg(*[
        F.max_by(_c(c), F.when(_c(c).isNotNull(), order)).alias(f"_src_{c}") for c in columns
    ])
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(latest, key, "full_outer")
    out = [_c(key)]
    for c in target.columns:
        if c == key:
            continue
        if c in columns:
            out.append(F.coalesce(F.col(f"_src_{c}"), _c(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(_c(c))
    return joined.select(*out)


def merge_dimension(dimension: DataFrame, changes: DataFrame, surrogate: str, business_key: str,
                    columns: Sequence[str]) -> DataFrame:
    """Merge one-row-per-business-key changes into a keyed dimension, matching on the surrogate key.

    A change whose business key has a surrogate key overwrites ``columns`` (nulls
    included). New business keys get keys max+1, max+2, ... in business-key order;
    existing keys never change.
    """
    keys = dimension.select(surrogate, business_key)
    matched = changes.join(keys, business_key, "left")
    updates = matched.where(F.col(surrogate).isNotNull()).drop(business_key)
    # Every update carries an existing surrogate key, so the merge inserts nothing.
    updated = merge(dimension, updates.select(surrogate, *columns), surrogate, columns,
                    insert_columns=[])
    top = dimension.agg(F.max(surrogate)).first()[0] or 0
    fresh = matched.where(F.col(surrogate).isNull()).drop(surrogate)
    inserted = surrogate_key(fresh, [business_key], surrogate, start=top + 1)
    inserted = inserted.select(*[
        (_c(c) if c in inserted.columns else F.lit(None)).cast(dimension.schema[c].dataType).alias(c)
        for c in dimension.columns
    ])
    return updated.select(*dimension.columns).unionByName(inserted)


def merge_with_audit(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                     order_by: Sequence[str], audited: Sequence[str], change_id: str):
    """Apply every change as its own Type 1 merge, in ``order_by`` order; also return audit rows.

    The value just before a change is the previous change of that key (a ``lag``
    over the key's changes) or else the target row, so the sequential merges are
    computed at once. Returns ``(merged, audit)``.
    """
    w = Window.partitionBy(key).orderBy(*[_c(c) for c in order_by])
    prev = changes.select(
        change_id, key, *order_by, *columns,
        *[F.lag(_c(c)).over(w).alias(f"_prev_{c}") for c in audited],
        (F.row_number().over(w) == 1).alias("_first_change"),
    )
    base = target.select(key, *[_c(c).alias(f"_base_{c}") for c in audited]).withColumn("_known", F.lit(True))
    joined = prev.join(base, key, "left")
    is_insert = F.col("_first_change") & F.col("_known").isNull()
    audit = joined.select(
        change_id, key,
        F.when(is_insert, "INSERT").otherwise("UPDATE").alias("action"),
        *[x for c in audited for x in (
            F.when(is_insert, F.lit(None)).when(F.col("_first_change"), F.col(f"_base_{c}"))
             .otherwise(F.col(f"_prev_{c}")).alias(f"old_{c}"),
            _c(c).alias(f"new_{c}"))],
    )
    merged = merge_latest(target, changes, key, columns, order_by)
    return merged, audit
