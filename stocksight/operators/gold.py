"""Gold: stock metrics, the reporting mart and the star schema.

All metrics are column expressions over one conformed row, so the mart is a
single filter and projection over the conformed table: no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.functions import round_half_away, safe_divide
from stocksight.policy import DEFAULT_POLICY, Policy
from stocksight.schema import FACT_COLUMNS


def cover_days() -> Column:
    """Signed, unrounded closing / adc_7_days; NULL when the ADC is 0 or NULL."""
    return safe_divide(F.col("closing_balance"), F.col("adc_7_days"))


def reported_adc() -> Column:
    """ADC 7 rounded up to cents, as the business reports it."""
    return F.ceil(F.col("adc_7_days") * 100) / 100


def stock_left_days() -> Column:
    """r(|r(closing) / reported ADC|), NULL when the reported ADC is 0 or NULL; negative stock shows positive days."""
    return round_half_away(F.abs(safe_divide(round_half_away(F.col("closing_balance")), reported_adc())))


def suggested_indent(policy: Policy = DEFAULT_POLICY) -> Column:
    """Order quantity to reach the policy's target cover.

    0 when cover is strictly above the no-order threshold; otherwise
    r(|adc_7 * target - closing|).  A NULL cover (ADC 0) fails the no-order
    test, so a non-selling item suggests its whole closing balance.  NULL for
    a region with no policy.  Not rounded to case size.
    """
    region = F.col("store_region")
    skip = policy.pick(region, "no_order_above")
    target = policy.pick(region, "target_cover_days")
    gap = F.col("adc_7_days") * target - F.col("closing_balance")
    need = round_half_away(F.greatest(gap, F.lit(0.0)) if policy.clamp_at_zero else F.abs(gap))
    return F.when(policy.has_policy(region), F.when(cover_days() > skip, F.lit(0.0)).otherwise(need))


def stock_health(policy: Policy = DEFAULT_POLICY) -> Column:
    """'Critical' at or below the critical cover, 'Excess' at or above the excess cover, else 'Normal'.

    NULL when cover is NULL or the region has no policy.
    """
    region = F.col("store_region")
    cover = cover_days()
    crit = policy.pick(region, "critical_at_or_below")
    exc = policy.pick(region, "excess_at_or_above")
    return (
        F.when(~policy.has_policy(region) | cover.isNull(), F.lit(None).cast("string"))
        .when(cover <= crit, F.lit("Critical"))
        .when(cover >= exc, F.lit("Excess"))
        .otherwise(F.lit("Normal"))
    )


def consumed_space() -> Column:
    return F.col("closing_balance") * F.col("frozen_capacity_in_ltr_for_one_unit")


def remaining_freezer_space() -> Column:
    """Consumed minus available litres: negative when there is room (the report's own definition)."""
    return consumed_space() - F.col("available_space_in_ltr")


def next_indent_date() -> Column:
    """Last indent date plus one cycle, whatever the row's date."""
    return F.date_add(F.col("last_indent_date"), F.col("indent_cycle"))


def latest_date(df: DataFrame, col: str = "date") -> dt.date | None:
    """The newest value of a date column: one scalar aggregate."""
    return df.agg(F.max(col)).first()[0]


def recent_years(df: DataFrame, as_of: dt.date, years: int = 2) -> DataFrame:
    """Rows dated on or after as_of minus `years` calendar years (29 Feb steps back to 28 Feb), no upper bound."""
    bound = F.add_months(F.lit(as_of).cast("date"), -12 * years)
    return df.filter(F.col("date") >= bound)


MART_CARRIED = [
    "date", "store_name", "store_region", "outlet_type", "field_coach", "area_coach",
    "product_key", "name", "opening_balance", "closing_balance", "adc_7_days", "adc_28_days",
    "criticality", "frozen_ambient", "case_size", "frozen_capacity_in_ltr_for_one_unit",
    "available_space_in_ltr", "last_indent_date", "indent_cycle", "type", "category",
    "state", "city", "sales", "sales_cost",
]

MART_COLUMNS = MART_CARRIED + [
    "upcoming_indent_cycle", "consumed_space", "total_freezer_space_f", "remaining_freezer_space",
    "stock_left_in_days", "suggested_indent", "stock_health",
]


def inventory_summary(conformed: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
                      years: int = 2) -> DataFrame:
    """The reporting mart: per conformed row of the last `years` years, stock metrics.

    ADC 7 is reported rounded up to cents; every derived value except days
    left uses the unrounded ADC.
    """
    df = recent_years(conformed, as_of, years)
    carried = [reported_adc().alias(c) if c == "adc_7_days" else F.col(c) for c in MART_CARRIED]
    return df.select(
        *carried,
        next_indent_date().alias("upcoming_indent_cycle"),
        consumed_space().alias("consumed_space"),
        F.col("available_space_in_ltr").alias("total_freezer_space_f"),
        remaining_freezer_space().alias("remaining_freezer_space"),
        stock_left_days().alias("stock_left_in_days"),
        suggested_indent(policy).alias("suggested_indent"),
        stock_health(policy).alias("stock_health"),
    )


def fact_item_balance(conformed: DataFrame) -> DataFrame:
    """Fact rows: keys, measures, averages and item attributes; no descriptive store or date columns."""
    return conformed.select(*FACT_COLUMNS)


def dim_date(conformed: DataFrame) -> DataFrame:
    """Calendar attributes for every distinct non-NULL business date.

    Sunday is day 0; weeks are ISO weeks starting on Monday; the year is the
    calendar year.
    """
    d = F.col("date")
    y = F.year(d)
    week_start = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    return (
        conformed.select("date").filter(d.isNotNull()).distinct()
        .select(
            F.date_format(d, "yyyyMMdd").alias("date_key"),
            d.alias("date"),
            (F.dayofweek(d) - 1).alias("day_of_week"),
            F.dayofmonth(d).alias("day_of_month"),
            F.dayofyear(d).alias("day_of_year"),
            F.weekofyear(d).alias("week_of_year"),
            week_start.alias("week_start_date"),
            F.date_add(week_start, 6).alias("week_end_date"),
            F.month(d).alias("month_num"),
            F.date_format(d, "MMM").alias("month_name"),
            F.dayofmonth(F.last_day(d)).alias("days_in_month"),
            (d == F.last_day(d)).alias("is_last_day_of_month"),
            F.quarter(d).alias("quarter_num"),
            F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
            y.alias("year_num"),
            (((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)).alias("is_leap_year"),
        )
    )


def dim_store(conformed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct (store key as text, name, region, outlet type, coaches) for non-NULL keys, plus audit times."""
    ts = F.lit(run_ts).cast("timestamp")
    return (
        conformed.filter(F.col("store_key").isNotNull())
        .select(
            F.col("store_key").cast("string").alias("store_key"),
            "store_name", "store_region", "outlet_type", "field_coach", "area_coach",
        )
        .distinct()
        .withColumns({"audit_row_create_date": ts, "audit_row_modified_date": ts})
    )


def dim_product(conformed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct (product key as text, cleaned name) for non-NULL keys, plus audit times."""
    ts = F.lit(run_ts).cast("timestamp")
    return (
        conformed.filter(F.col("product_key").isNotNull())
        .select(F.col("product_key").cast("string").alias("product_key"), "name")
        .distinct()
        .withColumns({"audit_row_create_date": ts, "audit_row_modified_date": ts})
    )
