"""Forecast daily demand per category for the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from starmill.functions.columns import literal, to_aliased_columns
from starmill.models.marts import COMPLETED, with_category

# Lookback window, in days, for estimating the current demand level.
LEVEL_DAYS = 42


def forecast_demand(
    fact_df: DataFrame,
    products_df: DataFrame,
    history_start: date,
    as_of_date: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return each category's forecast and actual daily units, starting on ``as_of_date``.

    The forecast is a weekday baseline over the full history, scaled by the recent ratio of actual
    to baseline demand. Both use medians, so outliers such as promotions or bulk orders do not
    distort the forecast. Windows run over daily totals, so the date range bounds partition size.
    """
    start_date = literal(history_start)
    end_date = literal(as_of_date + timedelta(horizon_days - 1))
    sales_df = fact_df.filter(
        f"{COMPLETED} AND quantity > 0 AND order_date BETWEEN {start_date} AND {end_date}"
    )
    category_demand_df = (
        with_category(sales_df, products_df)
        .filter("category IS NOT NULL")
        .groupBy("category", "order_date")
        .agg(*to_aliased_columns(units="sum(quantity)"))
        .groupBy("category")
        .agg(
            *to_aliased_columns(
                first_sale="min(order_date)",
                demand="map_from_entries(collect_list(struct(order_date, units)))",
            )
        )
    )
    daily_series_df = (
        category_demand_df.filter(f"first_sale < {literal(as_of_date)}")
        .selectExpr("*", f"explode(sequence({start_date}, {end_date})) AS day")
        .selectExpr(
            "category",
            "day",
            "ifnull(demand[day], 0) AS units",
            f"datediff({literal(as_of_date)}, day) AS age",
        )
    )
    weekday_baseline = (
        "median(IF(age > 0, units, NULL)) OVER (PARTITION BY category, weekday(day))"
    )
    recent_ratio = (
        f"IF(age BETWEEN 1 AND {LEVEL_DAYS}, try_divide(units, typical), NULL)"
    )
    return (
        daily_series_df.selectExpr("*", f"{weekday_baseline} AS typical")
        .selectExpr(
            "*", f"median({recent_ratio}) OVER (PARTITION BY category) AS level"
        )
        .filter("age <= 0")
        .selectExpr(
            "category",
            "day AS forecast_day",
            "units AS actual_units",
            "ifnull(typical * level, 0) AS forecast_units",
        )
    )
