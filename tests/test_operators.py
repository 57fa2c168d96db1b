"""Tests that joins, ordering and deduplication are correct and stay parallel under key skew."""

import random
import re
import statistics
from datetime import date
from itertools import accumulate

import pytest

from starmill.datasets import CUSTOMERS, ORDER_ITEMS, ORDERS
from starmill.functions.dates import seconds_between
from starmill.history import timeline
from starmill.ingestion.changes import changed_records
from starmill.models import incremental, views
from starmill.models.star import Star
from starmill.operators import key_ranges
from starmill.operators.joins import as_of_join, skew_join
from starmill.operators.ordering import Ordering, exact_median
from starmill.query_index import discover_queries
from starmill.session import SKEW_SETTINGS, create_small_dataframe
from starmill.sources.records import text_schema
from tests.builders import at_hour, history, version, write_extract
from tests.compare import assert_matches_plain_sql, assert_same_rows


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, [(1, "a")]),
        ("inner", True, [(1, "a"), (None, "b")]),
        ("left", False, [(1, "a"), (2, None), (None, None)]),
        ("anti", False, [(2,), (None,)]),
        ("anti", True, [(2,)]),
    ],
)
def test_skew_join_matches_regular_join(spark, how, nulls_match, expected):
    left = create_small_dataframe(spark, [[1], [2], [None]], "id bigint")
    right = create_small_dataframe(
        spark, [(1, "a"), (None, "b"), (3, "c")], "id bigint, label string"
    )
    assert_same_rows(skew_join(left, right, "id", how, nulls_match), expected)


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_df, bigint_df = (
        create_small_dataframe(spark, [[1]], f"id {dtype}")
        for dtype in ("int", "bigint")
    )
    assert skew_join(int_df, bigint_df, "id").count() == 1


def test_skew_join_lowers_skew_thresholds_unless_already_configured(spark):
    session, (factor_key, threshold_key) = spark.newSession(), SKEW_SETTINGS
    session.conf.set(factor_key, "7")
    skew_join(session.range(1), session.range(1), "id")
    assert (session.conf.get(factor_key), session.conf.get(threshold_key)) == (
        "7",
        "64m",
    )


def test_key_range_filter_keeps_requested_keys_without_shuffling_table(
    spark, as_if_large, capsys
):
    requested_keys = [None, -(2**63), -1, 63, 64, 2**63 - 1]
    keys = create_small_dataframe(spark, [[key] for key in requested_keys], "id bigint")
    filtered = key_ranges.filter_by_key_ranges(
        spark.range(100, 5000).union(keys), keys.union(keys)
    )
    assert_same_rows(filtered, keys.collect())
    assert "SortMergeJoin" not in get_executed_plan(filtered, capsys)


def test_key_range_filter_prunes_widest_gaps_above_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", 10)
    table = spark.range(0, 1000 << 20, 1 << 20)
    keys = table.filter(
        f"id % {2 << 20} = 0 AND id NOT BETWEEN {100 << 20} AND {900 << 20}"
    )
    filtered = key_ranges.filter_by_key_ranges(table, keys)
    assert keys.subtract(filtered).isEmpty() and filtered.count() < 200
    assert "Exchange" not in get_executed_plan(filtered, capsys)


def test_loads_and_merges_push_down_range_filters_to_all_history_scans(
    spark, tmp_path, capsys
):
    orders = [version(n, 1, None, "new", hour=n) for n in range(9)]
    items = [version(n + 100, n, 1, 1, None, hour=n) for n in range(9)]
    star = Star.of_extract(
        spark, write_extract(tmp_path, raw_orders=orders, raw_order_items=items)
    )
    records = create_small_dataframe(
        spark, [("8", "1", None, "paid")], text_schema(ORDERS.columns)
    )
    changed_lines = incremental.get_changed_lines(star, watermark=at_hour(7))
    for changes in (
        changed_lines,
        changed_records(records, star.history(ORDERS), ORDERS),
    ):
        changes.explain("formatted")
        scans = re.findall(
            r"\(\d+\) Scan parquet.*?ReadSchema", capsys.readouterr().out, re.DOTALL
        )
        assert changes.count() == 1 and scans
        assert all(re.search(r"PushedFilters: .*GreaterThan", scan) for scan in scans)


def test_fact_join_splits_skewed_order_partition(spark, as_if_large, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    items = [version(n, n if n % 2 else 0, n**3, n**2, None) for n in range(20_000)]
    orders = [version(n, 1, None, "completed") for n in range(1_000)]
    raw = {
        ORDER_ITEMS: history(spark, ORDER_ITEMS, items),
        ORDERS: history(spark, ORDERS, orders),
    }
    plan = get_executed_plan(Star(raw.get).fact_sales.groupBy("order_id").max(), capsys)
    assert "skew=true" in plan
    assert "row_number(), 1, Partial" in plan


def test_deduplication_breaks_ties_by_run_then_cleaned_then_raw_values(spark):
    rows = [
        version(1, 9, None, "z", run="run_a"),
        version(1, None, None, None, run="run_b"),
        version(2, 1, None, "completed"),
        version(2, 1, None, "Pending"),
        (3, 1, None, "OPEN", "z.csv", *version()[1:]),
        (3, 1, None, "open", "a.csv", *version()[1:]),
    ]
    current = views.build_deduped_view(history(spark, ORDERS, rows), ORDERS)
    assert_same_rows(
        current.select("order_id", "status", "_source_file"),
        [(1, None, "export.csv"), (2, "pending", "export.csv"), (3, "open", "a.csv")],
    )


def test_focused_on_keeps_corrected_version_of_matching_record(spark):
    rows = [
        version(1, 1, None, " Lost"),
        version(1, 1, None, "completed", hour=1),
        version(None, 1, None, "LOST"),
        version(2, 1, None, "completed"),
    ]
    star = Star(lambda _: history(spark, ORDERS, rows)).focused_on(
        ORDERS, "status = 'lost'"
    )
    assert_same_rows(
        star.orders.select("order_id", "status"), [(1, "completed"), (None, "lost")]
    )


def test_cleaning_ignores_default_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale.getDefault()
    # The email address is synthetic test data.
    df = history(
        spark, CUSTOMERS, [version(1, " A\t ", " ", " ÉLIF@EXAMPLE.INFO", None, None)]
    )
    locale.setDefault(locale("tr", "TR"))
    try:
        cleaned = views.build_staging_view(df, CUSTOMERS).first()
    finally:
        locale.setDefault(original_locale)
    assert cleaned[1:5] == ("A\t", "", "élif@example.info", None)


def test_durations_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    start = "TIMESTAMP_NTZ'2025-03-30 01:00:00'"
    end = "TIMESTAMP_NTZ'2025-03-30 02:30:00.000001'"
    assert (
        str(spark.sql(f"SELECT {seconds_between(start, end)}").first()[0])
        == "5400.000001"
    )


def test_as_of_join_uses_effective_state_and_ignores_future_states(spark):
    jan_1, jan_2, jan_3 = (date(2025, 1, day) for day in (1, 2, 3))
    states = create_small_dataframe(
        spark, [(1, jan_2, "a"), (1, jan_3, None)], "id int, since date, v string"
    )
    lookups = [
        (1, jan_1),
        (1, jan_2),
        (1, jan_2),
        (1, jan_3),
        (1, None),
        (None, jan_2),
        (2, jan_2),
    ]
    joined = as_of_join(
        create_small_dataframe(spark, lookups, "id int, day date"),
        states,
        "id",
        "day",
        "since",
    )
    assert_same_rows(
        joined, [(*row, "a" if row == (1, jan_2) else None) for row in lookups]
    )


@pytest.mark.parametrize("block", [None, "step DIV 7", "step", "0"])
def test_block_partitioning_preserves_lag_lead_and_running_sums(spark, block):
    rng = random.Random(3)
    rows, expected = [], []
    for key, length in (("hot", 60), (None, 9), ("single", 1)):
        steps = sorted(rng.sample(range(100), length))
        amounts = [rng.randint(-5, 5) for _ in steps]
        rows += [(key, *pair) for pair in zip(steps, amounts)]
        windowed = zip(
            steps, amounts, [None, *amounts], [*amounts[1:], None], accumulate(amounts)
        )
        expected += [(key, *values, sum(amounts)) for values in windowed]
    ordering = Ordering(["key"], "step", block)
    df = create_small_dataframe(spark, rows, "key string, step int, amount int")
    df = ordering.with_next(ordering.with_previous(df, before="amount"), after="amount")
    assert_same_rows(ordering.with_running_sums(df, so_far="amount"), expected)


@pytest.mark.parametrize("name", ["customer_history_scd2", "history_compaction"])
def test_splitting_long_timelines_preserves_results(
    spark, messy_shop, monkeypatch, name
):
    monkeypatch.setattr(timeline, "MAX_UNSPLIT_LOADS", 0)
    assert_matches_plain_sql(spark, discover_queries()[name], messy_shop)


def test_exact_median_across_partitions(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        "even": [1.0, 1.0, 2.0, 9.0],
        "tied": [4.0] * 50 + [5.0],
        None: [rng.random() for _ in range(200)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        create_small_dataframe(spark, rows, "key string, v double"),
        ["key"],
        "v",
        "median",
    )
    assert_same_rows(
        medians, [(key, statistics.median(values)) for key, values in groups.items()]
    )
