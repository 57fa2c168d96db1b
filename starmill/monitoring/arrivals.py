"""Reports on data arrival: freshness, daily volume and late-arriving parent records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import (
    CUSTOMERS,
    INGESTED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from starmill.functions.columns import literal, to_aliased_columns
from starmill.functions.dates import (
    to_date,
    hours_between,
    truncate_to_month,
    whole_seconds_between,
)
from starmill.operators.joins import skew_join
from starmill.operators.ordering import Ordering
from starmill.operators.sets import union_all
from starmill.session import create_small_dataframe

# (child, parent) per relation. The child's foreign key has the same name as the parent's key.
RELATIONS = {
    "item_order": (ORDER_ITEMS, ORDERS),
    "item_product": (ORDER_ITEMS, PRODUCTS),
    "order_customer": (ORDERS, CUSTOMERS),
}


def compute_freshness(histories: dict[Dataset, DataFrame]) -> DataFrame:
    """Return each table's size, watermark, lag behind the freshest table and longest load gap."""
    arrivals = _union_arrivals(histories)
    loads = arrivals.groupBy("dataset", "loaded_at").agg(
        *to_aliased_columns(n="count(*)")
    )
    by_time = Ordering(["dataset"], "loaded_at", to_date("loaded_at"))
    load_stats = (
        by_time.with_previous(loads, previous="loaded_at")
        .groupBy("dataset")
        .agg(
            *to_aliased_columns(
                row_count="sum(n)",
                load_count="count(*)",
                first_loaded_at="min(loaded_at)",
                watermark="max(loaded_at)",
                longest_gap_seconds=f"max({whole_seconds_between('previous', 'loaded_at')})",
            )
        )
    )
    key_counts = arrivals.groupBy("dataset").agg(
        *to_aliased_columns(key_count="count(DISTINCT key)")
    )
    tables = create_small_dataframe(
        arrivals.sparkSession, [[ds.name] for ds in histories], "dataset string"
    )
    count_columns = ["row_count", "key_count", "load_count"]
    return (
        tables.join(load_stats, "dataset", "left")
        .join(key_counts, "dataset", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "dataset",
            *count_columns,
            "first_loaded_at",
            "watermark",
            f"{whole_seconds_between('watermark', 'max(watermark) OVER ()')} AS lag_seconds",
            "longest_gap_seconds",
        )
    )


def detect_volume_anomalies(
    histories: dict[Dataset, DataFrame], baseline_days: int = 28, tolerance: int = 5
) -> DataFrame:
    """Count rows per table and day, and flag outliers against the median of the preceding days.

    An outlier is more than ``tolerance`` median absolute deviations (MAD) from that median, with
    the MAD floored at one row. Days without loads count as zero.
    """
    day_window = "PARTITION BY dataset ORDER BY load_day"
    daily_counts = (
        _union_arrivals(histories)
        .groupBy("dataset", *to_aliased_columns(load_day=to_date("loaded_at")))
        .agg(*to_aliased_columns(n="count(*)"))
        .selectExpr(
            "*",
            f"ifnull(date_sub(lead(load_day) OVER ({day_window}), 1), load_day) AS quiet",
        )
        .selectExpr(
            "dataset",
            "n",
            "posexplode(sequence(load_day, quiet)) AS (waited, load_day)",
        )
        .selectExpr("dataset", "load_day", "IF(waited = 0, n, 0) AS row_count")
    )
    baseline_window = (
        f"{day_window} ROWS BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    )

    def median(values: str) -> str:
        lower = (baseline_days - 1) // 2
        upper = baseline_days // 2
        return f"(sort_array({values})[{lower}] + sort_array({values})[{upper}]) / 2"

    deviation = median("transform(past, n -> abs(n - usual_rows))")
    is_anomaly = (
        f"abs(row_count - usual_rows) > {tolerance} * greatest(usual_deviation, 1)"
    )
    return (
        daily_counts.selectExpr(
            "*", f"collect_list(row_count) OVER ({baseline_window}) AS seen"
        )
        .selectExpr(
            "* EXCEPT (seen)", f"IF(size(seen) = {baseline_days}, seen, NULL) AS past"
        )
        .selectExpr("*", f"{median('past')} AS usual_rows")
        .selectExpr("*", f"{deviation} AS usual_deviation")
        .selectExpr("* EXCEPT (past)", f"{is_anomaly} AS is_anomaly")
    )


def summarize_late_parents(histories: dict[Dataset, DataFrame]) -> DataFrame:
    """Count references to late or missing parents per relation and month, with wait times."""

    def compute_wait_times(name: str, child: Dataset, parent: Dataset) -> DataFrame:
        first_seen = f"min({INGESTED_AT})"
        keys = [child.key, parent.key]
        references = (
            histories[child]
            .dropna(subset=keys)
            .groupBy(*keys)
            .agg(*to_aliased_columns(linked=first_seen))
        )
        parents = (
            histories[parent]
            .groupBy(parent.key)
            .agg(*to_aliased_columns(arrived=first_seen))
        )
        return skew_join(references, parents, parent.key, "left").selectExpr(
            f"{literal(name)} AS relation_name",
            f"{truncate_to_month('linked')} AS month_start",
            "arrived IS NULL AS missing",
            f"IF(arrived > linked, {hours_between('linked', 'arrived')}, NULL) AS wait_hours",
        )

    return (
        union_all(
            compute_wait_times(name, *relation) for name, relation in RELATIONS.items()
        )
        .groupBy("relation_name", "month_start")
        .agg(
            *to_aliased_columns(
                links="count(*)",
                late_links="count(wait_hours)",
                missing_links="count_if(missing)",
                mean_wait_hours="avg(wait_hours)",
                max_wait_hours="max(wait_hours)",
            )
        )
    )


def _union_arrivals(histories: dict[Dataset, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            *to_aliased_columns(
                dataset=literal(dataset.name), key=dataset.key, loaded_at=INGESTED_AT
            )
        )
        for dataset, df in histories.items()
    )
