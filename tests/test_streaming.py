"""Tests for streaming job retractions, alert deadlines and idempotent batch replay."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from starmill.datasets import ORDER_ITEMS, ORDERS
from starmill.reports import Interrupted
from starmill.streaming import sales
from starmill.streaming.aggregates import CurrentOrders
from starmill.streaming.alerts import ItemsAwaitingOrder, OverduePendingOrders
from starmill.streaming.drops import DropIngestion, mark_ready, read_ready_drops
from starmill.streaming.job import STATE_STORE_CONFIG, read_version_stream
from tests.builders import at_hour, history, version, write_drop
from tests.compare import assert_same_rows

PRICE = Decimal("2.50")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source directories, then run a new job instance on all available data."""

    def run_job(job_cls, orders=(), items=()):
        job = job_cls(spark, str(tmp_path / "job"))
        streams = []
        for dataset in job.datasets:
            source_dir = tmp_path / dataset.name
            source_dir.mkdir(exist_ok=True)
            if rows := {ORDERS: orders, ORDER_ITEMS: items}[dataset]:
                history(spark, dataset, rows).write.mode("append").parquet(
                    str(source_dir)
                )
            streams.append(read_version_stream(spark, str(source_dir), dataset))
        job.start(*streams).awaitTermination()
        return job.result.read()

    return run_job


def with_failure_after_apply(job_cls):
    class FailingJob(job_cls):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise Interrupted

    return FailingJob


def test_replayed_batch_is_not_counted_twice(deliver):
    deliver(CurrentOrders, orders=[version(None, 1, None, "Paid", hour=5)])
    with pytest.raises(StreamingQueryException):
        deliver(
            with_failure_after_apply(CurrentOrders),
            orders=[version(None, 2, None, "new")],
        )
    assert_same_rows(
        deliver(CurrentOrders), [(None, 1, None, "paid", at_hour(5), at_hour(0), 2)]
    )


def test_replayed_batch_is_not_stored_twice(spark, deliver, tmp_path):
    orders = [version(7, 1, None, "new")]
    items = [version(1, 7, 1, 2, PRICE)] * 2
    with pytest.raises(StreamingQueryException):
        deliver(with_failure_after_apply(sales.SalesFactJob), orders, items)
    job = sales.SalesFactJob(spark, str(tmp_path / "job"))
    job.tidy()
    assert deliver(sales.SalesFactJob).count() == 1
    assert_same_rows(job.history(ORDERS), orders)
    assert_same_rows(job.history(ORDER_ITEMS), items)


def test_job_splits_backlog_and_uses_rocksdb_without_session_config(spark, tmp_path):
    source_dir = str(tmp_path / "inbox")
    rows = [version(n, 1, None, "new") for n in range(3)]
    history(spark, ORDERS, rows).repartitionByRange(3, ORDERS.key).write.parquet(
        source_dir
    )
    job = CurrentOrders(spark, str(tmp_path / "job"))
    query = job.start(read_version_stream(spark, source_dir, ORDERS, batch_bytes=1))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get(STATE_STORE_CONFIG[0], None) is None
    job.tidy()
    assert job.result.read().count() == 3 and job.result.unused_folders() == []


def test_sales_line_is_emitted_on_order_arrival_and_retracted_when_orphaned(deliver):
    assert deliver(
        sales.SalesFactJob, items=[version(None, 7, 1, 2, PRICE, hour=1)]
    ).isEmpty()
    assert deliver(sales.SalesFactJob, orders=[version(7, 1, None, "new")]).count() == 1
    assert (
        deliver(
            sales.SalesFactJob, items=[version(None, 8, 1, 2, PRICE, hour=0)]
        ).count()
        == 1
    )
    assert deliver(
        sales.SalesFactJob, items=[version(None, 8, 1, 2, PRICE, hour=2)]
    ).isEmpty()


def test_daily_revenue_recovers_from_failure_between_commits(deliver, monkeypatch):
    def inject_failure(*args, **kwargs):
        raise Interrupted

    deliver(
        sales.DailyRevenueJob,
        [version(7, 1, None, "new")],
        [version(1, 7, 1, 2, PRICE)],
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(sales, "merge", inject_failure)
        deliver(sales.DailyRevenueJob, orders=[version(7, 1, None, "paid", hour=1)])
    assert_same_rows(deliver(sales.DailyRevenueJob), [(None, "paid", 1, 2, 5)])
    corrected_df = deliver(
        sales.DailyRevenueJob, items=[version(1, 7, 1, None, PRICE, hour=2)]
    )
    assert_same_rows(corrected_df, [(None, "paid", 1, 0, 0)])


def test_item_alert_fires_after_deadline_and_is_retracted_by_late_order(deliver):
    unrelated_orders = [version(None, 1, None, None, hour=24)]
    assert deliver(
        ItemsAwaitingOrder, unrelated_orders, [version(1, 7, 1, 1, PRICE)]
    ).isEmpty()
    overdue_df = deliver(
        ItemsAwaitingOrder, orders=[version(None, 1, None, None, hour=25)]
    )
    assert_same_rows(overdue_df, [(1, 7, at_hour(0), None)])
    assert deliver(
        ItemsAwaitingOrder, orders=[version(7, 1, None, None, hour=24)]
    ).isEmpty()


def test_late_version_retracts_overdue_pending_alert(deliver):
    assert deliver(OverduePendingOrders, [version(7, 1, None, " Pending")]).isEmpty()
    overdue_df = deliver(OverduePendingOrders, [version(8, 1, None, None, hour=169)])
    assert_same_rows(overdue_df, [(7, at_hour(0), None, None)])
    assert deliver(
        OverduePendingOrders, [version(7, 1, None, None, hour=168)]
    ).isEmpty()


def test_drops_are_ingested_once_in_order_and_only_when_ready(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing area"
    for name, line in (("3", "1,1,,paid"), ("2", "bad key"), ("1", "1,1,,new")):
        mark_ready(spark, write_drop(landing_dir / name, orders=[line]))
    write_drop(landing_dir / "4", orders=["1,1,,still arriving"])
    with pytest.raises(StreamingQueryException):
        job = with_failure_after_apply(DropIngestion)(warehouse)
        job.start(read_ready_drops(spark, str(landing_dir))).awaitTermination()
    DropIngestion(warehouse).start(
        read_ready_drops(spark, str(landing_dir))
    ).awaitTermination()
    log = warehouse.log.read().orderBy("ingestion_timestamp").collect()
    assert [entry.status for entry in log] == ["SUCCESS", "FAILED", "SUCCESS"]
    versions = warehouse.history(ORDERS).orderBy("_ingestion_timestamp").collect()
    assert [row.status for row in versions] == ["new", "paid"]
