"""Totals over everything that came before a row, for keys of any size.

A plain window takes all rows of a key into one task. Here the rows of a key are first
summed per period of time; a window over these few sums gives what every period starts
with, and the rows themselves are only ordered within their period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def running_totals(rows: DataFrame, key: str, moment: str, sums: Sequence[str] = (), greatest: Sequence[str] = (),
                   same_moment: bool = False, period: int = MICROS_PER_DAY) -> DataFrame:
    """Replace each named column by its sum, or greatest value, over the key's earlier rows.

    ``moment`` is a bigint column, by default in microseconds; rows of the same moment count
    only with ``same_moment``. Nulls are skipped, and what has no earlier value is null. Rows
    without a moment see only each other, and no other row sees them.
    """
    place = [key, "_period"]
    rows = rows.withColumn("_period", F.floor(F.col(moment) / F.lit(period)))
    totals = {c: F.sum for c in sums} | {c: F.max for c in greatest}
    by_moment = Window.partitionBy(*place).orderBy(moment).rangeBetween(Window.unboundedPreceding, 0 if same_moment else -1)
    by_period = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = rows.where(F.col(moment).isNotNull()).groupBy(*place).agg(*(total(c).alias(c) for c, total in totals.items()))
    before = periods.select(*place, *(total(c).over(by_period).alias(f"_before_{c}") for c, total in totals.items()))
    within = rows.withColumns({c: total(c).over(by_moment) for c, total in totals.items()})

    here, earlier = F.col, lambda c: F.col(f"_before_{c}")
    whole = {c: F.coalesce(here(c) + earlier(c), here(c), earlier(c)) for c in sums} | {c: F.greatest(here(c), earlier(c)) for c in greatest}
    joined = within.join(before, place, "left").withColumns(whole)
    return joined.select(*(c for c in rows.columns if c != "_period"))
