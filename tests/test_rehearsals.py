"""Tests that queries replaying drops through the loader match a naive reference implementation."""

import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

from starmill.datasets import DATASETS, ORDER_ITEMS, ORDERS
from starmill.ingestion.queries import (
    incremental_append,
    ingest_directory,
    ingest_restart,
    ingest_write_failure,
)
from starmill.plain_sql import load_plain_sql
from starmill.plans.queries import (
    gated_release,
    onboard_dataset,
    quality_suite,
    refresh_warehouse,
)
from starmill.streaming.queries import stream_ingest_drops
from tests.builders import version, write_extract
from tests.compare import assert_same_rows, query_models, collect_rows, run_sql
from tests.naive_pipeline import NaiveWarehouse, read_drops


def test_ingest_directory_logs_every_attempt(spark, messy_shop):
    naive = NaiveWarehouse(messy_shop)
    expected = [
        (
            drop_no,
            dataset.file_name,
            file_hash,
            dataset.target_table,
            status,
            len(rows or ()),
        )
        for drop_no, files in read_drops(messy_shop).items()
        for dataset, file_hash, rows in naive.ingest(files)
        for status in ["FAILED" if rows is None else "SUCCESS"]
    ]
    log = ingest_directory(spark, messy_shop).collect()
    assert_same_rows([row[:6] for row in log], expected)
    assert all((row.error_message is None) == (row.status == "SUCCESS") for row in log)
    assert all(re.fullmatch(r"run_\d{8}_\d{6}_[0-9a-f]{8}", row.run_id) for row in log)
    assert len({row.run_id for row in log}) == len({row.drop_no for row in log})


def test_restart_reappends_only_rows_that_still_differ(spark, messy_shop):
    naive, expected, stop_at = NaiveWarehouse(messy_shop), [], ORDERS

    def get_order_rows(attempts):
        return next((rows for dataset, _, rows in attempts if dataset == ORDERS), None)

    for drop_no, files in read_drops(messy_shop).items():
        appended = get_order_rows(naive.ingest(files, stop_at))
        expected += [(drop_no, 1, *row) for row in appended or ()]
        if stop_at and appended is not None:
            stop_at = None
            expected += [
                (drop_no, 2, *row) for row in get_order_rows(naive.ingest(files))
            ]
    assert any(attempt == 2 for _, attempt, *_ in expected)
    assert_same_rows(ingest_restart(spark, messy_shop), expected)


def test_write_failure_is_logged_once_and_retried(spark, messy_shop):
    naive = NaiveWarehouse(messy_shop)
    expected = []
    has_failed = False
    for drop_no, files in read_drops(messy_shop).items():
        attempt = 1
        row_counts = {dataset: len(rows) for dataset, rows in naive.raw.items()}
        for dataset, file_hash, rows in naive.ingest(files):
            file = (dataset.file_name, file_hash)
            loaded = len(rows or ())
            if dataset == ORDERS and loaded and not has_failed:
                expected.append(
                    (drop_no, attempt, *file, "FAILED", 0, row_counts[dataset])
                )
                attempt, has_failed = 2, True
            status = "FAILED" if rows is None else "SUCCESS"
            expected.append(
                (drop_no, attempt, *file, status, loaded, row_counts[dataset] + loaded)
            )
    log = ingest_write_failure(spark, messy_shop).orderBy("logged_at").collect()
    assert has_failed and [row[:7] for row in log] == expected
    assert len({row.logged_at for row in log}) == len(log)
    assert len({row.run_id for row in log}) == len(
        {(row.drop_no, row.attempt) for row in log}
    )


def test_onboarding_tracks_refund_changes_across_drops(spark, tmp_path):
    first = ["order_id,reason", "1,Late", "2, Torn", ",no key"]
    drops = [
        first,
        first,
        ["order_id,reason", "1,Lost", "2, Torn", ",x"],
        ["", "3,Late", "four"],
    ]
    extract = write_extract(
        tmp_path,
        [{"refunds.csv": lines, "orders.csv": ["", "2,9,,new"]} for lines in drops],
        raw_orders=[version(1, 9, None, " Cancelled")],
        raw_order_items=[version(5, 1, 7, 2, Decimal("1.50"))] * 2,
    )
    unmatched_order = (False, None, None, None, None)
    assert_same_rows(
        onboard_dataset(spark, extract),
        [
            (1, "Lost", 3, 2, True, 9, None, "cancelled", 3),
            (2, "Torn", 1, 1, *unmatched_order),
            (None, "x", 3, 2, *unmatched_order),
        ],
    )


def test_blocked_release_builds_only_unaffected_marts_and_next_release_deploys(
    spark, tmp_path
):
    day, price = date(2025, 1, 1), Decimal(1)
    extract = write_extract(
        tmp_path,
        raw_customers=[version(1, "A", "B", "a@example.com", "Peru", day)],
        raw_products=[version(7, "Lamp", "Decor", price)],
        raw_orders=[version(1, 1, day, "pending"), *[version(2, 1, day, "lost")] * 2],
        raw_order_items=[version(n, n % 2 + 1, 7, 1, price) for n in range(3)],
    )
    marts = (
        "dim_customers",
        "dim_products",
        "dim_date",
        "fact_sales",
        "fact_sales_incremental",
    )
    blocked_counts = zip(marts, [1, 1, None, None, None])
    expected = [
        (1, mart, "blocked", 1, 0, row_count, None)
        for mart, row_count in blocked_counts
    ]
    expected += [
        (2, mart, "deployed", 0, 3, n, n) for mart, n in zip(marts, [1, 1, 1, 2, 2])
    ]
    assert_same_rows(gated_release(spark, extract), expected)


def test_forced_reload_ignores_ingestion_log(spark, messy_shop):
    naive = NaiveWarehouse(messy_shop)
    initial_watermark = max(row[-2] for row in naive.raw[ORDER_ITEMS])
    expected = [
        (drop_no, *row, ORDER_ITEMS.file_name)
        for drop_no, files in read_drops(messy_shop).items()
        for row in naive.append(ORDER_ITEMS, files.get(ORDER_ITEMS.file_name, "")) or ()
    ]
    appended = collect_rows(incremental_append(spark, messy_shop))
    assert_same_rows([row[:-2] for row in appended], expected)
    drops, timestamps, run_ids = zip(*sorted({(row[0], *row[-2:]) for row in appended}))
    assert len(set(drops)) == len(set(run_ids)) == len(drops)
    assert [initial_watermark, *timestamps] == sorted({initial_watermark, *timestamps})


def test_streaming_ingestion_matches_batch_ingestion(spark, messy_shop):
    naive = NaiveWarehouse(messy_shop)
    existing_keys = {
        dataset: set(naive.current(dataset)) - {None} for dataset in DATASETS
    }
    drops_by_key = defaultdict(list)
    for drop_no, files in read_drops(messy_shop).items():
        for dataset, _, rows in naive.ingest(files):
            for row in rows or ():
                drops_by_key[dataset, row[0]].append(drop_no)
    expected = [
        (
            dataset.name,
            key,
            len(drops),
            min(drops),
            max(drops),
            key not in existing_keys[dataset],
        )
        for (dataset, key), drops in drops_by_key.items()
    ]
    assert_same_rows(stream_ingest_drops(spark, messy_shop), expected)


def test_refresh_reports_mart_metrics_after_each_drop(spark, messy_shop, tmp_path):
    naive, expected = NaiveWarehouse(messy_shop), []
    for drop_no, files in read_drops(messy_shop).items():
        appended = [rows for _, _, rows in naive.ingest(files)]
        loaded = sum(len(rows or ()) for rows in appended)
        if None in appended:
            expected.append((drop_no, "ingest_failed", loaded, *[None] * 8))
            continue
        naive.merge_fact()
        extract = write_extract(
            tmp_path, **{dataset.raw_table: rows for dataset, rows in naive.raw.items()}
        )
        marts = ("dim_customers", "dim_products", "dim_date", "fact_sales")
        row_counts = [len(query_models(extract, f"FROM {mart}")) for mart in marts]
        [(revenue,)] = query_models(extract, "SELECT sum(sales_amount) FROM completed")
        failures = _failures(extract, naive.merged_fact)
        summary = (
            len(naive.merged_fact),
            revenue,
            sum(map(bool, failures)),
            sum(failures),
        )
        expected.append((drop_no, "checks_failed", loaded, *row_counts, *summary))
    assert_same_rows(refresh_warehouse(spark, messy_shop), expected)


def _failures(extract: str, merged_fact: list[tuple]) -> list[int]:
    """Return the quality suite's failure counts, using the merged rows for the incremental fact."""
    _, suite_results = run_sql(extract, load_plain_sql(quality_suite))
    item_ids, _, customer_ids, product_ids, _ = columns = list(zip(*merged_fact))[:5]
    counts = [column.count(None) for column in columns]
    assert len(set(item_ids) - {None}) == len(item_ids) - item_ids.count(None)
    for ids, dimension in (
        (customer_ids, "dim_customers"),
        (product_ids, "dim_products"),
    ):
        valid_keys = {
            None,
            *(row[0] for row in query_models(extract, f"FROM {dimension}")),
        }
        counts.append(sum(value not in valid_keys for value in ids))
    return counts + [
        row[3] for row in suite_results if row[0] != "fact_sales_incremental"
    ]
