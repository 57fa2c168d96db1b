"""Tests that jobs minimize scans of large inputs and handle edge-case rows correctly."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from starmill.datasets import INGESTED_AT
from starmill.models import incremental
from starmill.models.definitions import FULL_FACT, INCREMENTAL_FACT
from starmill.models.star import Star
from starmill.operators import key_blocks, key_ranges, merge
from starmill.plans.environment import Environment
from starmill.plans.runs import check_environment
from starmill.quality.checks import Measure, Relationship, not_null, run_checks
from starmill.quality.suite import KNOWN_STATUS
from starmill.session import Scratch, materialize, create_small_dataframe
from starmill.sources.table import Table
from starmill.sources.warehouse import Warehouse
from tests.builders import at_hour, version, write_extract
from tests.compare import assert_same_rows

DAY, PRICE = date(2025, 1, 1), Decimal(1)

# Thresholds at which a few dozen keys are broadcast individually, as bitmaps, or not at all.
BROADCAST_LIMITS = [key_ranges.MAX_BROADCAST_KEYS, 12, 0]


class Scan(NamedTuple):
    files: set[str]
    pushed_filters: str


@pytest.fixture
def scans(monkeypatch):
    """Record the Parquet scans of every DataFrame written or collected during a test."""
    recorded_scans = []

    def record_scans(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                splits = [
                    split
                    for part in leaf.inputRDD().partitions()
                    for split in part.files()
                ]
                files = {split.toPath().toUri().getPath() for split in splits}
                recorded_scans.append(
                    Scan(files, leaf.metadata().apply("PushedFilters"))
                )

    def instrument(action, get_df):
        def wrapper(instance, *args, **kwargs):
            record_scans(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    write = DataFrameWriter.parquet
    collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrameWriter, "parquet", instrument(write, lambda writer: writer._df)
    )
    monkeypatch.setattr(DataFrame, "collect", instrument(collect, lambda df: df))
    return recorded_scans


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def filter_scans_by_path(path, scans):
    return [scan for scan in scans if any(path in file for file in scan.files)]


def test_merge_scans_each_history_twice_with_range_pushdown(
    spark, tmp_path, table, scans
):
    orders = [version(n, 1, DAY, "new", hour=n) for n in range(9)]
    items = [version(n + 100, n, 1, 1, PRICE, hour=n) for n in range(9)]
    star = Star.of_extract(
        spark, write_extract(tmp_path, raw_orders=orders, raw_order_items=items)
    )
    incremental.merge_changes(table, star.before(at_hour(6)))
    scans.clear()
    incremental.merge_changes(table, star)
    for name in ("raw_orders", "raw_order_items"):
        assert len(filter_scans_by_path(name, scans)) == 2
        assert not [
            scan
            for scan in filter_scans_by_path(name, scans)
            if "GreaterThan" not in scan.pushed_filters
        ]
    assert table.read().count() == 9


@pytest.mark.parametrize("broadcast_limit", BROADCAST_LIMITS)
def test_changed_lines_handle_reassignment_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(key_blocks, "MAX_PLAIN_ROWS", broadcast_limit)

    def item(item_id, order_id, hour):
        return version(item_id, order_id, None, None, None, hour=hour)

    orders = [
        *(version(key, 1, DAY, "new") for key in (None, 1, 2)),
        *(
            version(key, None, None, " Paid", hour=8)
            for key in (None, 2, 2, *range(20, 50))
        ),
        version(3, 1, DAY, None, hour=8),
    ]
    items = {
        "untouched": [item(10, 1, 5)],
        "order changed": [item(11, 2, 0), item(11, 2, 0)],
        "left the changed order before": [item(12, 2, 0), item(12, 1, 1)],
        "moved to an old order": [item(13, 2, 0), item(13, 1, 7), item(13, 1, 7)],
        "moved to no order": [
            item(14, 2, 0),
            item(14, 99, 7),
            item(15, 2, 0),
            item(15, None, 7),
        ],
        "came before its order": [item(16, 3, 0)],
        "without a key": [item(None, 2, 0), item(None, 1, 9)],
        "without a load time": [(17, 2, None, None, None, None, None, None)],
    }
    extract = write_extract(
        tmp_path, raw_orders=orders, raw_order_items=sum(items.values(), [])
    )
    with Scratch(spark) as scratch:
        changed_df = incremental.get_changed_lines(
            Star.of_extract(spark, extract), at_hour(5), scratch.store
        )
        assert_same_rows(
            changed_df.select("order_item_id", "order_id", "status", INGESTED_AT),
            [
                (11, 2, "paid", at_hour(8)),
                (13, 1, "new", at_hour(7)),
                (16, 3, None, at_hour(8)),
                (None, 1, "new", at_hour(9)),
                (17, 2, "paid", at_hour(8)),
            ],
        )


@pytest.mark.parametrize("broadcast_limit", BROADCAST_LIMITS)
def test_key_or_predicate_filter_returns_each_row_once_without_shuffle(
    spark, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", broadcast_limit)
    lookup_keys = [None, *range(30)]
    ranges = key_ranges.KeyRanges.of(
        create_small_dataframe(spark, [[key] for key in lookup_keys * 2], "id bigint")
    )
    rows = [
        (key, is_new)
        for key in (None, -1, 0, 29, 29, 30)
        for is_new in (None, False, True)
    ]
    filtered_df = ranges.narrow_or(
        create_small_dataframe(spark, rows, "id bigint, new boolean"), "new"
    )
    assert (
        "SortMergeJoin"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        filtered_df,
        [(key, is_new) for key, is_new in rows if is_new or key in lookup_keys],
    )


def test_merge_scans_large_file_once_and_compacts_small_files(spark, table, scans):
    df = spark.range(0, 40_000, 1, 1).selectExpr("id", "xxhash64(id) AS v")
    merge.rebuild(table, materialize(df), "id")
    (large_file,) = table.read().inputFiles()
    for key in (3, 60, 40_000):
        merge.merge(
            table,
            create_small_dataframe(spark, [(key, 0)], "id bigint, v bigint"),
            "id",
        )
    assert len(filter_scans_by_path(large_file.rpartition("/")[2], scans)) == 1
    rows_per_file_df = table.read().groupBy("_metadata.file_path").count()
    assert_same_rows(rows_per_file_df.select("count"), [[39_998], [3]])
    assert_same_rows(table.read().filter("v = 0"), [(3, 0), (60, 0), (40_000, 0)])


@pytest.mark.parametrize("broadcast_limit", [key_ranges.MAX_BROADCAST_KEYS, 0])
def test_whole_file_rewrite_preserves_null_and_duplicate_key_semantics(
    spark, table, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(merge, "MIN_WHOLE_FILE_BYTES", 0)

    def upsert(rows, **options):
        merge.merge(
            table,
            create_small_dataframe(spark, rows, "id bigint, v string"),
            "id",
            **options,
        )
        return table.read()

    unchanged = [(-1, None), (-1, None), (1, "a")]
    new = [(2, "x"), (2, None), (3, "y")]
    assert_same_rows(upsert([]), [])
    upsert([*unchanged, (2, "b"), (2, "c"), (None, "d")])
    assert_same_rows(
        upsert([*new, (None, "z")]), [*unchanged, *new, (None, "d"), (None, "z")]
    )
    assert_same_rows(
        upsert([(None, None)], nulls_match=True), [*unchanged, *new, (None, None)]
    )
    assert_same_rows(upsert([]), [*unchanged, *new, (None, None)])


@pytest.mark.parametrize("broadcast_limit", BROADCAST_LIMITS)
def test_relationship_checks_share_scan_with_row_checks(
    spark, table, scans, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", broadcast_limit)
    rows = [
        (1, 1, None),
        (1, 1, None),
        (None, 99, 1),
        (77, None, 1),
        (77, -1, None),
        (78, 2, 2),
    ]
    parent_rows = [[key] for key in (None, *range(30))] * 2
    models = {
        "child": table.replace(
            create_small_dataframe(spark, rows, "a bigint, b int, c bigint")
        ).read(),
        "a": create_small_dataframe(spark, parent_rows, "a bigint"),
        "b": create_small_dataframe(spark, parent_rows, "b bigint"),
        "c": create_small_dataframe(spark, [], "c bigint"),
    }
    checks = [
        *(Relationship("child", name, name) for name in "abc"),
        *not_null("child", "a"),
    ]
    row_count = Measure("child", "rows", "count(*)")
    report = run_checks(checks, models.get, [row_count])
    assert list(report.failures.values()) == [3, 2, 3, 1] and report.figures == {
        row_count: 6
    }
    assert len(filter_scans_by_path("/table/data/", scans)) == (
        1 if broadcast_limit else 3
    )


def test_checks_on_deduplicated_view_scan_history_twice(spark, tmp_path, scans):
    statuses = {
        1: ["lost", "pending"],
        2: ["pending", "lost"],
        3: ["lost", None],
        None: ["odd"],
    }
    orders = [
        version(key, 1, DAY, status, hour=hour)
        for key, history in statuses.items()
        for hour, status in enumerate(history)
    ]
    warehouse = Warehouse.trial(spark, write_extract(tmp_path, raw_orders=orders * 2))
    checks = [
        KNOWN_STATUS,
        *not_null(KNOWN_STATUS.model, "order_id", "customer_id", "status"),
    ]
    report = check_environment(Environment(warehouse), checks)
    assert list(report.failures.values()) == [2, 1, 0, 1]
    assert len(filter_scans_by_path("raw_orders", scans)) == 2


def test_incremental_build_scans_full_fact_once_for_newer_rows(spark, tmp_path, scans):
    items = [
        version(key, 1, 1, 1, PRICE, hour=hour)
        for hour, key in enumerate([7, None, 7, None])
    ]
    extract = write_extract(
        tmp_path, raw_orders=[version(1, 1, DAY, None)], raw_order_items=items
    )
    environment = Environment(Warehouse.trial(spark, extract))
    star = Star(environment.warehouse.history)
    facts = [FULL_FACT, INCREMENTAL_FACT]
    environment.prepare()
    environment.build_models(facts, star.before(at_hour(2)))
    scans.clear()
    environment.build_models(facts, star)
    assert len(filter_scans_by_path("/fact_sales/", scans)) == 1
    merged_df = environment.read(INCREMENTAL_FACT.name).select(
        "order_item_id", INGESTED_AT
    )
    assert_same_rows(
        merged_df, [(None, at_hour(1)), (7, at_hour(2)), (None, at_hour(3))]
    )
