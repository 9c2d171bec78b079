"""Dimensional-model builders: date dimensions, keyed dimensions and key lookups.

A date dimension is a calendar spine from ``spark.range`` (distributed, one row per
day) with every attribute a built-in date expression. Keyed dimensions get gapless
surrogate keys from :func:`granary.operators.keys.surrogate_key`. Lookups swap a
business key for a surrogate key by a left or inner join of a two-column projection.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.keys import surrogate_key
from granary.session import join_small, use_utc


def date_key(col: Column) -> Column:
    """The ``yyyymmdd`` integer of a date or timestamp (null stays null)."""
    d = F.to_date(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, inclusive: bool = True,
              name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end``; a reversed range is empty."""
    use_utc(spark)
    days = (end - start).days + (1 if inclusive else 0)
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )


def _quarter_label(year: Column, quarter: Column) -> Column:
    return F.concat(year.cast("string"), F.lit("Q"), quarter.cast("string"))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date,
                   fiscal_offset_months: int = 6) -> DataFrame:
    """The 23-column calendar and fiscal date dimension, both ends included.

    Weekdays count Sunday as 1; weeks are ISO weeks; fiscal attributes are those of
    the date shifted forward by ``fiscal_offset_months``.
    """
    d = F.col("full_date")
    fiscal = F.add_months(d, fiscal_offset_months)
    return day_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        F.date_format(d, "yyyy/MM/dd").alias("date_name"),
        F.date_format(d, "MM/dd/yyyy").alias("date_name_us"),
        F.date_format(d, "dd/MM/yyyy").alias("date_name_eu"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.when(F.dayofweek(d).isin(1, 7), "Weekend").otherwise("Weekday").alias("weekday_weekend"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_of_year"),
        F.when(F.last_day(d) == d, "Y").otherwise("N").alias("is_last_day_of_month"),
        F.quarter(d).alias("calendar_quarter"),
        F.year(d).alias("calendar_year"),
        F.date_format(d, "yyyy-MM").alias("calendar_year_month"),
        _quarter_label(F.year(d), F.quarter(d)).alias("calendar_year_qtr"),
        F.month(fiscal).alias("fiscal_month_of_year"),
        F.quarter(fiscal).alias("fiscal_quarter"),
        F.year(fiscal).alias("fiscal_year"),
        F.date_format(fiscal, "yyyy-MM").alias("fiscal_year_month"),
        _quarter_label(F.year(fiscal), F.quarter(fiscal)).alias("fiscal_year_qtr"),
    )


# Public holidays of the extended calendar, as rules: (name, month, day) for fixed
# dates and (name, month, weekday Sunday=1, occurrence, -1 for the last) for floating ones.
FIXED_HOLIDAYS = [
    ("New Year's Day", 1, 1),
    ("Independence Day", 7, 4),
    ("Veterans Day", 11, 11),
    ("Christmas Day", 12, 25),
]
FLOATING_HOLIDAYS = [
    ("Martin Luther King Jr Day", 1, 2, 3),
    ("Presidents Day", 2, 2, 3),
    ("Memorial Day", 5, 2, -1),
    ("Labor Day", 9, 2, 1),
    ("Columbus Day", 10, 2, 2),
    ("Thanksgiving Day", 11, 5, 4),
]
# Named special days that are not holidays: (name, month, day).
SPECIAL_DAYS = [
    ("Valentine's Day", 2, 14),
    ("Saint Patrick's Day", 3, 17),
    ("Halloween", 10, 31),
    ("Christmas Eve", 12, 24),
    ("New Year's Eve", 12, 31),
]


def _day_suffix(day: Column) -> Column:
    return (F.when(day.isin(11, 12, 13), "th")
            .when(day % 10 == 1, "st").when(day % 10 == 2, "nd").when(day % 10 == 3, "rd")
            .otherwise("th"))


def _name_by_rule(d: Column, dow: Column, nth_in_month: Column, last_in_month: Column,
                  fixed, floating) -> Column:
    name = F.lit(None).cast("string")
    for label, month, day in fixed:
        name = F.when((F.month(d) == month) & (F.dayofmonth(d) == day), F.lit(label)).otherwise(name)
    for label, month, weekday, nth in floating:
        hit = (F.month(d) == month) & (dow == weekday)
        hit = hit & (last_in_month if nth == -1 else nth_in_month == nth)
        name = F.when(hit, F.lit(label)).otherwise(name)
    return name


def _week_start(x: Column) -> Column:
    """The Sunday that starts the week holding ``x``."""
    return F.date_sub(x, F.dayofweek(x) - 1)


def extended_date_dimension(spark: SparkSession, start: dt.date, end: dt.date,
                            as_of: dt.date, fiscal_offset_months: int = 6) -> DataFrame:
    """The 41-column extended calendar, ``end`` excluded.

    Adds day suffixes, short names, Sunday-based week of year and of month, the
    weekday's occurrence within the month, period bounds computed from each row's own
    date, rule-based holidays and special days, fiscal periods, and offsets from
    ``as_of`` counted as period boundaries crossed (days, weeks, months, quarters, years).
    """
    d = F.col("full_date")
    dow = F.dayofweek(d)
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    first_of_month = F.trunc(d, "month")
    first_of_quarter = F.trunc(d, "quarter")
    nth = (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int")
    last_in_month = F.month(F.date_add(d, 7)) != F.month(d)
    fiscal = F.add_months(d, fiscal_offset_months)
    asof = F.lit(as_of)
    holiday = _name_by_rule(d, dow, nth, last_in_month, FIXED_HOLIDAYS, FLOATING_HOLIDAYS)
    special = _name_by_rule(d, dow, nth, last_in_month, SPECIAL_DAYS, [])
    # Sunday-based weeks: a new week begins each Sunday; week 1 holds January 1st.
    week_sunday = ((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7).cast("int") + 1
    week_of_month = ((F.dayofmonth(d) + F.dayofweek(first_of_month) - 2) / 7).cast("int") + 1
    month_index = F.year(d) * 12 + F.month(d)
    asof_month_index = F.year(asof) * 12 + F.month(asof)
    return day_spine(spark, start, end, inclusive=False).select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day_of_month"),
        F.concat(F.dayofmonth(d).cast("string"), _day_suffix(F.dayofmonth(d))).alias("day_suffix"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.substring(F.date_format(d, "EEEE"), 1, 1).alias("day_name_initial"),
        nth.alias("day_of_week_in_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_of_month.alias("week_of_month"),
        week_sunday.alias("week_of_year"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMM yyyy").alias("month_year"),
        first_of_month.alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        first_of_quarter.alias("first_day_of_quarter"),
        F.date_sub(F.add_months(first_of_quarter, 3), 1).alias("last_day_of_quarter"),
        jan1.alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        dow.isin(1, 7).alias("is_weekend"),
        holiday.isNotNull().alias("is_holiday"),
        holiday.alias("holiday_name"),
        special.alias("special_day"),
        F.month(fiscal).alias("fiscal_month"),
        F.quarter(fiscal).alias("fiscal_quarter"),
        F.year(fiscal).alias("fiscal_year"),
        F.date_format(fiscal, "yyyy-MM").alias("fiscal_year_month"),
        _quarter_label(F.year(fiscal), F.quarter(fiscal)).alias("fiscal_year_qtr"),
        F.datediff(d, asof).alias("days_from_as_of"),
        (F.datediff(_week_start(d), _week_start(asof)) / 7).cast("int").alias("weeks_from_as_of"),
        (month_index - asof_month_index).alias("months_from_as_of"),
        ((F.year(d) * 4 + F.quarter(d)) - (F.year(asof) * 4 + F.quarter(asof))).alias("quarters_from_as_of"),
        (F.year(d) - F.year(asof)).alias("years_from_as_of"),
    )


def keyed_dimension(df: DataFrame, business_key: str, key_name: str,
                    columns: Sequence[str] | None = None,
                    renames: dict[str, str] | None = None) -> DataFrame:
    """Select the dimension's columns, rename, and put a gapless surrogate key first."""
    picked = df.select(*(columns or df.columns))
    if renames:
        picked = picked.withColumnsRenamed(renames)
        business_key = renames.get(business_key, business_key)
    return surrogate_key(picked, [business_key], key_name)


def lookup_key(fact: DataFrame, dim: DataFrame, fact_col: str, dim_business_key: str,
               dim_key: str, as_name: str | None = None, how: str = "left",
               broadcast_bounded: bool = False) -> DataFrame:
    """Swap ``fact_col`` for the dimension's surrogate key (named ``as_name``), once per role.

    The dimension is reduced to (business key, surrogate key) before the join. Bounded
    dimensions are broadcast outright; others only after a row-count check.
    """
    as_name = as_name or dim_key
    pair = dim.select(F.col(dim_business_key).alias("_bk"), F.col(dim_key).alias(as_name))
    if broadcast_bounded:
        joined = fact.join(F.broadcast(pair), fact[fact_col] == pair["_bk"], how)
    else:
        joined = join_small(fact, pair, fact[fact_col] == pair["_bk"], how)
    return joined.drop("_bk")
