"""End-to-end tests for refreshes, quality-gated builds, environments and the CLI."""

from datetime import date
from decimal import Decimal

import pytest

from starmill import cli
from starmill.datasets import DATASETS, ORDER_ITEMS, ORDERS
from starmill.history.maintenance import QUARANTINE_SCHEMA, quarantine_invalid_keys
from starmill.ingestion.loader import ingest_folder
from starmill.models import incremental
from starmill.models.definitions import MODELS
from starmill.models.star import Star
from starmill.plans import queries, runs
from starmill.plans.environment import Environment, schema_name
from starmill.plans.project import SHOP_PROJECT, Project
from starmill.plans.refunds import REFUNDS_PROJECT
from starmill.sources.catalog import NameTaken
from starmill.sources.warehouse import Warehouse
from starmill.streaming.queries import stream_ingest_drops
from tests.builders import VALID_DROP, history, version, write_drop
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("target", "layer", "expected"),
    [
        ("dev", " MARTS ", "DEV_MARTS"),
        ("ci", "STAGING", "CI_STAGING"),
        ("prod", "MARTS", "PROD_MARTS"),
        ("qa", " MARTS", "MARTS"),
        ("prod", None, "analytics"),
    ],
)
def test_schema_names(target, layer, expected):
    assert schema_name(target, layer, default_schema="analytics") == expected


def test_refresh_propagates_changes_to_published_tables(spark, warehouse, tmp_path):
    first_run = runs.refresh(
        warehouse, write_drop(tmp_path / "1", **VALID_DROP), validate=True
    )
    assert first_run.outcome == "succeeded"
    assert (
        spark.table("dev_marts.dim_customers")
        .filter("email = 'bo@example.com'")
        .count()
        == 1
    )
    sunday = spark.table("dev_marts.dim_date").orderBy("date_day").first()
    assert sunday == (date(2025, 3, 2), 2025, 1, 3, "Mar", 2, 0, "Sun")

    changes = {
        "orders": ["101,2,2025-03-03,Cancelled"],
        "order_items": ["1001,999,11,1,12.00"],
    }
    assert runs.refresh(warehouse, write_drop(tmp_path / "2", **changes)).succeeded

    def read_fact(name):
        return spark.table(f"dev_marts.{name}").select(
            "order_item_id", "status", "sales_amount"
        )

    expected = [
        (1000, "completed", Decimal("9.00")),
        (1002, "cancelled", Decimal("4.00")),
    ]
    assert_same_rows(read_fact("fact_sales"), expected)
    assert_same_rows(
        read_fact("fact_sales_incremental"), [*expected, (1001, "completed", 12)]
    )
    Environment(warehouse).build(full_refresh=True)
    assert_same_rows(read_fact("fact_sales_incremental"), expected)

    malformed_drop = write_drop(
        tmp_path / "3", products=["12,Mug,Decor,1"], orders=["x"]
    )
    assert runs.refresh(warehouse, malformed_drop).outcome == "ingest_failed"
    assert spark.table("dev_staging.stg_products").count() == 3
    assert spark.table("dev_marts.dim_products").count() == 2

    Environment(Warehouse(spark, warehouse.location, "later_")).attach()
    assert spark.table("later_dev_marts.fact_sales").columns[-1] == "sales_amount"


def test_trial_runs_do_not_modify_published_tables(
    spark, warehouse, messy_shop, tmp_path
):
    def snapshot_published_tables() -> dict:
        schemas = ("raw", "prod_staging", "prod_intermediate", "prod_marts")
        tables = [
            table for schema in schemas for table in spark.catalog.listTables(schema)
        ]
        names = [
            f"{table.database}.{table.name}"
            for table in tables
            if not table.isTemporary
        ]
        return {name: set(spark.table(name).collect()) for name in names}

    queries.ci_gated_build(spark, messy_shop)
    runs.refresh(warehouse, write_drop(tmp_path / "drop", **VALID_DROP), "prod")
    before = snapshot_published_tables()
    assert (
        len(before["raw.raw_orders"]) == 2 and len(before["prod_marts.fact_sales"]) == 3
    )
    for trial_run in (
        queries.ci_gated_build,
        queries.deploy_production,
        stream_ingest_drops,
    ):
        assert trial_run(spark, messy_shop).collect()
    assert snapshot_published_tables() == before


def test_warehouse_rejects_schema_already_in_use(spark, warehouse, tmp_path):
    trial = Warehouse.trial(spark)
    other_dir = str(tmp_path / "other")
    warehouse.publish_raw()
    spark.sql("CREATE SCHEMA prepared_raw")
    Warehouse(spark, other_dir, "prepared_").publish_raw()
    spark.sql("CREATE SCHEMA used_raw")
    spark.sql("CREATE VIEW used_raw.raw_orders AS SELECT 1 AS one")
    for conflicting in (
        trial,
        Warehouse(spark, other_dir),
        Warehouse(spark, other_dir, "used_"),
    ):
        with pytest.raises(NameTaken):
            Environment(conflicting).build()
    assert not spark.catalog.databaseExists("dev_marts")


def test_release_is_blocked_until_invalid_keys_are_quarantined(
    spark, warehouse, tmp_path
):
    bad_rows = {
        "customers": ["3,No,Mail,,Peru,2025-01-04"],
        "products": ["12,Mug,,1.00"],
        "orders": [
            "102,3,2025-03-04,pending",
            "103,1,2025-03-04,lost",
            ",1,2025-03-04,pending",
        ],
        "order_items": [
            "1003,102,10,1,1",
            "1004,100,12,1,1",
            "1005,100,10,0,1",
            "1006,100,10,,",
        ],
    }
    delivery = {name: [*lines, *bad_rows[name]] for name, lines in VALID_DROP.items()}
    ingest_folder(warehouse, write_drop(tmp_path / "drop", **delivery))
    blocked = runs.release(warehouse)
    assert blocked.outcome == "blocked" and not blocked.succeeded
    assert not (tmp_path / "warehouse" / "prod_marts").exists()

    loaded = {dataset: warehouse.history(dataset).collect() for dataset in DATASETS}
    assert [quarantine_invalid_keys(warehouse) for _ in range(2)] == [8, 0]
    reasons = {}
    for dataset in DATASETS:
        quarantined = (
            warehouse.table(QUARANTINE_SCHEMA, dataset.raw_table).read().collect()
        )
        reasons |= {row[0]: row.quarantine_reason for row in quarantined}
        remaining = warehouse.history(dataset).collect()
        assert_same_rows(
            [*remaining, *(row[:-1] for row in quarantined)], loaded[dataset]
        )
    assert reasons == {
        3: "no email",
        12: "no category",
        None: "no key",
        102: "no remaining customer_id",
        103: "no accepted status",
        1003: "no remaining order_id",
        1004: "no remaining product_id",
        1005: "quantity not positive",
    }
    released = runs.release(warehouse)
    assert released.deployed and released.succeeded
    assert spark.table("prod_marts.fact_sales").count() == 4


def test_refresh_processes_datasets_declared_by_project(spark, warehouse, tmp_path):
    folder = write_drop(tmp_path / "drop", **VALID_DROP)
    (tmp_path / "drop" / "refunds.csv").write_text(
        "id,why\n100, Broken \n404,Late\n404,Late\n"
    )
    assert len(runs.refresh(warehouse, folder).ingestion.loads) == 4
    report = runs.refresh(warehouse, folder, project=SHOP_PROJECT + REFUNDS_PROJECT)
    assert [load.file.name for load in report.ingestion.loads] == ["refunds.csv"]
    assert list(map(str, report.quality.failed)) == [
        "relationships on fact_refunds.order_id"
    ]
    assert len(report.quality.failures) == 34
    assert_same_rows(
        spark.table("dev_marts.fact_refunds").drop("_pipeline_run_id"),
        [
            (100, "Broken", 1, True, 1, date(2025, 3, 2), "completed", 21),
            (404, "Late", 2, False, None, None, None, None),
        ],
    )
    assert spark.table("dev_staging.stg_refunds").count() == 3


def test_project_rejects_undeclared_model_and_check_dependencies():
    with pytest.raises(ValueError, match="earlier layer"):
        Project(models=[MODELS["fact_sales"]])
    with pytest.raises(ValueError, match="unknown"):
        Project(checks=SHOP_PROJECT.checks)


def test_every_published_column_has_description(spark, messy_shop):
    rows = queries.model_catalog(spark, messy_shop).collect()
    assert len({(row.model, row.column_description) for row in rows}) == len(rows) == 99
    assert all(row.model_description and row.column_description for row in rows)
    by_name = {(row.model, row.column_name): row[2:6] for row in rows}
    assert by_name["fact_sales", "customer_id"][1:] == (
        3,
        "bigint",
        "not_null,relationships",
    )
    assert by_name["stg_products", "price"] == ("DEV_STAGING", 4, "decimal(10,2)", None)
    assert by_name["int_orders_deduped", "status"][2:] == (
        "string",
        "accepted_values,not_null",
    )
    assert {
        row.data_type for row in rows if row.column_name in ("email", "status")
    } == {"string"}


def test_rejected_delivery_is_not_loaded(warehouse, tmp_path):
    folder = write_drop(tmp_path / "drop", **{**VALID_DROP, "orders": ["1,1,,Pending"]})
    assert runs.refresh(warehouse, folder, validate=True).outcome == "delivery_rejected"
    assert not warehouse.log.exists()


def test_cli_enforces_quality_gate(spark, warehouse, tmp_path, capsys, monkeypatch):
    def run_cli(*args):
        return cli.main([*args, "--warehouse", warehouse.location])

    monkeypatch.setattr(cli, "create_session", lambda: spark)
    delivery = {**VALID_DROP, "orders": ["100,1,2025-03-02,returned"]}
    assert run_cli("ingest", write_drop(tmp_path / "1", **delivery)) == 0
    assert run_cli("ci") == 1
    assert "fact_sales: skipped" in capsys.readouterr().out
    written_tables = {
        path.name for path in (tmp_path / "warehouse" / "ci_marts").iterdir()
    }
    assert written_tables == {"dim_customers", "dim_products"}

    assert run_cli("ingest", write_drop(tmp_path / "2", **VALID_DROP)) == 0
    assert run_cli("ci") == 0
    assert capsys.readouterr().out.count(": built") == len(MODELS)
    assert not (tmp_path / "warehouse" / "prod_marts").exists()

    assert (
        run_cli(
            "ingest", write_drop(tmp_path / "3", orders=["101,2,2025-03-03,cancelled"])
        )
        == 0
    )
    assert run_cli("merge", "--target", "ci") == 0
    assert (
        spark.table("ci_marts.fact_sales_incremental")
        .filter("status = 'cancelled'")
        .count()
        == 1
    )
    assert spark.table("ci_marts.fact_sales").filter("status = 'cancelled'").isEmpty()

    capsys.readouterr()
    assert run_cli("unused") == 0
    unused_folders = capsys.readouterr().out.splitlines()
    assert any("/ci_marts/dim_customers/" in folder for folder in unused_folders)
    assert not set(unused_folders) & set(warehouse.raw(ORDERS).contents().folders)
    assert run_cli("check", "--target", "prod") == 1
    assert run_cli("describe", "--target", "ci") == 0
    assert "The price paid for one unit." in capsys.readouterr().out

    output = str(tmp_path / "totals")
    assert (
        cli.main(["query", "order_totals", warehouse.location, "--output", output]) == 0
    )
    assert_same_rows(spark.read.parquet(output).select("order_total"), [[21], [4]])


def test_incremental_merge_only_includes_rows_strictly_after_watermark(
    spark, warehouse
):
    target = warehouse.table("marts", "fact")
    raw = {ORDERS: [], ORDER_ITEMS: []}

    def append_and_merge(dataset, row):
        raw[dataset].append(row)
        incremental.merge_changes(target, Star(lambda ds: history(spark, ds, raw[ds])))
        return sorted(target.read().select("order_item_id", "status").collect())

    assert append_and_merge(ORDER_ITEMS, version(1, 7, 1, 1, None, hour=1)) == []
    assert append_and_merge(ORDERS, version(7, 1, None, "new", hour=2)) == [(1, "new")]
    assert append_and_merge(ORDER_ITEMS, version(2, 7, 1, 1, None, hour=2)) == [
        (1, "new")
    ]
    assert append_and_merge(ORDERS, version(7, 1, None, "paid", hour=3)) == [
        (1, "paid"),
        (2, "paid"),
    ]
