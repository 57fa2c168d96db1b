"""Test that large-table code paths return the same rows as the default paths and shuffle less."""

import random
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starmill.analytics.sales import build_wide_table
from starmill.datasets import DATASETS, ORDERS, ORDER_ITEMS
from starmill.history import timeline
from starmill.history.maintenance import quarantine_invalid_keys
from starmill.learning import recommendations
from starmill.models import incremental, views
from starmill.models.star import Star
from starmill.operators import key_blocks, key_ranges, merge, pagerank
from starmill.operators.lookups import with_dimensions
from starmill.operators.overlaps import build_memberships
from starmill.plain_sql import load_plain_sql
from starmill.plans.environment import Environment
from starmill.plans.inventory import summarize_change
from starmill.plans.sampling import write_sample
from starmill.quality.checks import Relationship, Unique, run_checks
from starmill.query_index import discover_queries
from starmill.session import materialize, create_small_dataframe
from starmill.sources.table import Table
from starmill.sources.warehouse import Warehouse
from tests.builders import version, write_extract
from tests.compare import assert_same_rows, collect_rows, run_sql

BLOCK_SIZE = key_blocks.BLOCK


@pytest.fixture(autouse=True)
def large_routes(monkeypatch, as_if_large):
    monkeypatch.setattr(key_blocks, "MAX_PLAIN_ROWS", 0)
    monkeypatch.setattr(key_blocks, "BLOCK_BITS", 6)
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", 20)
    monkeypatch.setattr(merge, "MIN_PIECE_ROWS", 10)


@pytest.fixture
def written(monkeypatch):
    """Record the ``get_shuffle_keys`` output for every DataFrame written to Parquet in a test."""
    shuffle_keys = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        shuffle_keys.extend(get_shuffle_keys(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffle_keys


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write synthetic data with sequential IDs, ties, duplicates, nulls and foreign key changes."""
    rng = random.Random(7)

    def generate_versions(keys, *choices):
        rows = [
            version(
                key,
                *map(rng.choice, choices),
                hour=rng.choice([-9, 100, 3000, 5000, 7000]),
                run=rng.choice(["run_a", "run_b"]),
            )
            for key in [None, None, *keys]
            for _ in range(rng.choice([1, 1, 2, 3]))
        ]
        return rows + rows[::17]

    days = [None, date(2024, 5, 1), date(2025, 5, 1)]
    prices = [None, Decimal(2), Decimal("4.50")]
    texts = [None, "", "a", " a", "B"]
    statuses = [None, "completed", " Completed", "pending"]
    return write_extract(
        tmp_path_factory.mktemp("sequential"),
        raw_customers=generate_versions(range(40), texts, texts, texts, texts, days),
        raw_products=generate_versions(range(40), texts, texts, prices),
        raw_orders=generate_versions(
            range(-20, 100), [None, *range(44)], days, statuses
        ),
        raw_order_items=generate_versions(
            range(-70, 230),
            [None, *range(-22, 104)],
            [None, *range(44)],
            [None, 0, 1, 3],
            prices,
        ),
    )


def get_shuffle_keys(df):
    """Return the first key of each hash shuffle in the plan of ``df``, skipping broadcast sides."""
    shuffle_keys, broadcast_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if broadcast_depth is None or depth <= broadcast_depth:
            broadcast_depth = depth if "BroadcastExchange" in line else None
            shuffle_keys += re.findall(r"Exchange hashpartitioning\(.*?(\w+)#", line)
    return shuffle_keys


def run_and_verify_query(spark, shop, name):
    """Run the named query, assert that it matches its plain SQL version, and return the result."""
    query = discover_queries()[name]
    result_df = query(spark, shop)
    assert_same_rows(result_df.select("*"), run_sql(shop, load_plain_sql(query))[1])
    return result_df


def test_fact_sales_uses_one_shuffle_plus_one_for_duplicate_items(spark, shop):
    assert get_shuffle_keys(Star.of_extract(spark, shop).fact_sales) == [
        BLOCK_SIZE,
        BLOCK_SIZE,
    ]
    run_and_verify_query(spark, shop, "fact_sales")


def test_skewed_blocks_fall_back_to_hot_key_splitting(spark, shop, monkeypatch):
    monkeypatch.setattr(key_blocks, "MAX_BLOCK_ROWS", 300)
    assert {BLOCK_SIZE, "order_id"} <= set(
        get_shuffle_keys(Star.of_extract(spark, shop).fact_sales)
    )
    run_and_verify_query(spark, shop, "fact_sales")
    monkeypatch.setattr(key_blocks, "MAX_BLOCK_ROWS", 100)
    run_and_verify_query(spark, shop, "int_order_items_deduped")


def test_fact_drift_uses_one_block_shuffle(spark, shop):
    assert get_shuffle_keys(run_and_verify_query(spark, shop, "fact_drift")) == [
        BLOCK_SIZE
    ]


def test_key_ranges_filter_dense_keys_exactly_without_shuffle(spark):
    included = [[key] for key in (None, -(2**63), 2**63 - 1, *range(-300, 300, 7))]
    excluded = [[key] for key in (1 - 2**63, 2**40, *range(-299, 300, 7))]
    keys = key_ranges.KeyRanges.of(
        create_small_dataframe(spark, included * 2, "id bigint")
    )
    df = create_small_dataframe(spark, included + excluded, "id bigint")
    assert get_shuffle_keys(keys.narrow(df)) == get_shuffle_keys(keys.lacking(df)) == []
    assert_same_rows(keys.narrow(df), included)
    assert_same_rows(keys.lacking(df), [[None], *excluded])


def test_merge_shuffles_only_small_range_fragments(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    merge.rebuild(
        table, materialize(spark.range(0, 100, 1, 2).selectExpr("id", "0 AS v")), "id"
    )
    for key in (3, 60, 100):
        merge.merge(
            table, create_small_dataframe(spark, [(key, 1)], "id bigint, v int"), "id"
        )
    assert_same_rows(
        table.read(), [(key, int(key in (3, 60, 100))) for key in range(101)]
    )
    rows_per_file_df = table.read().groupBy("_metadata.file_path").count()
    assert_same_rows(rows_per_file_df.select("count"), [[49], [49], [3]])


def test_summary_counts_distinct_items_without_shuffling_by_item_id(spark, shop):
    fact_df = materialize(Star.of_extract(spark, shop).fact_sales_incremental)
    for target_df in (fact_df.union(fact_df), fact_df.filter("quantity > 99")):
        expected_df = target_df.selectExpr(
            "count(*)",
            "count(DISTINCT order_item_id)",
            "ifnull(sum(sales_amount) FILTER (WHERE status = 'completed'), 0)",
            "max(_ingestion_timestamp)",
        )
        assert "order_item_id" not in get_shuffle_keys(incremental.summarize(target_df))
        assert_same_rows(incremental.summarize(target_df), collect_rows(expected_df))


def test_key_checks_shuffle_only_violating_rows(spark):
    ids = {
        "child": [None, None, 7, 7, 500, 500, *range(200)],
        "parent": [None, *range(199)],
    }
    models = {
        name: create_small_dataframe(spark, [[key] for key in ids[name]], "id bigint")
        for name in ids
    }
    unique_check = Unique("child", "id")
    fk_check = Relationship("child", "id", "parent")
    assert run_checks([unique_check, fk_check], models.get).failures == {
        unique_check: 2,
        fk_check: 3,
    }
    assert get_shuffle_keys(fk_check.failures(models.get)) == []
    assert (
        "LeftSemi"
        in unique_check.violations(models.get)._jdf.queryExecution().toString()
    )


def test_quarantine_avoids_foreign_key_and_valid_row_shuffles(spark, tmp_path, written):
    day, price = date(2025, 1, 1), Decimal(1)
    extract = write_extract(
        tmp_path,
        raw_customers=[
            version(n, "a", "b", "c" if n else None, "d", day) for n in range(30)
        ],
        raw_products=[version(n, "a", "b", price) for n in range(30)],
        raw_orders=[version(n, n, day, "completed") for n in range(30)],
        raw_order_items=[version(n, n // 2, n % 31, 1, price) for n in range(60)],
    )
    warehouse = Warehouse.trial(spark, extract)
    assert quarantine_invalid_keys(warehouse) == 5
    valid_df = warehouse.history(ORDER_ITEMS).select("order_item_id")
    assert_same_rows(valid_df, [[n] for n in range(2, 60) if n != 30])
    assert [written.count(key) for key in ("product_id", "order_item_id")] == [0, 1]


def test_deduped_view_count_reads_only_key_column(spark, shop):
    view_df = spark.sql(
        views.deduped_sql(f"parquet.`{shop}/raw_orders.parquet`", ORDERS)
    )
    assert_same_rows(
        view_df, collect_rows(run_and_verify_query(spark, shop, "int_orders_deduped"))
    )
    plan = view_df.groupBy().count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_change_summary_shuffles_by_block_and_counts_duplicates_and_nulls(spark):
    before_df = create_small_dataframe(
        spark, [(1, "a"), (1, "a"), (None, None), (2, "b")], "id int, v string"
    )
    after_df = create_small_dataframe(
        spark, [(1, "a"), (None, None), (2, None)], "id int, v string"
    )
    summary_df = summarize_change(before_df, after_df, "id")
    assert get_shuffle_keys(summary_df) == [BLOCK_SIZE]
    assert_same_rows(summary_df, [(4, 3, 1, 2)])


def test_column_profile_does_not_group_by_individual_integer_values(spark, shop):
    profile_df = run_and_verify_query(spark, shop, "column_profile")
    plan = profile_df._jdf.queryExecution().executedPlan().toString()
    groupings = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert groupings and not [keys for keys in groupings if "integer_value" in keys]


def test_streaming_revenue_retracts_lines_without_shuffling_fact_table(
    spark, shop, written
):
    run_and_verify_query(spark, shop, "stream_daily_revenue")
    assert BLOCK_SIZE in written and not {"order_item_id", "order_id"} & set(written)


def test_run_change_summary_uses_one_block_shuffle_per_table_for_any_load_count(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_UNSPLIT_LOADS", 0)
    assert (
        get_shuffle_keys(run_and_verify_query(spark, shop, "run_change_summary"))[1::2]
        == [BLOCK_SIZE] * 4
    )


def test_sequential_ids_compress_to_under_one_byte_each(spark, tmp_path):
    ids_df = spark.range(2**40, 2**40 + 50_000, 1, 1)
    for stored_df in (
        materialize(ids_df),
        Table(spark, str(tmp_path / "ids")).replace(ids_df).read(),
    ):
        (path,) = stored_df.inputFiles()
        assert (
            pq.read_metadata(path).row_group(0).column(0).total_compressed_size < 5_000
        )


def test_deployment_preview_uses_one_block_shuffle_per_model(spark, shop):
    assert (
        get_shuffle_keys(run_and_verify_query(spark, shop, "deployment_preview"))
        == [BLOCK_SIZE] * 3
    )


def test_change_feed_uses_one_shuffle_per_table_for_any_load_count(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_UNSPLIT_LOADS", 0)
    assert (
        get_shuffle_keys(run_and_verify_query(spark, shop, "attribute_change_feed"))
        == [BLOCK_SIZE] * 4
    )


def test_environment_build_does_not_shuffle_by_primary_key(spark, shop, written):
    Environment(Warehouse.trial(spark, shop)).build()
    assert BLOCK_SIZE in written and not {dataset.key for dataset in DATASETS} & set(
        written
    )


def test_wide_export_shuffles_by_key_only_for_dimension_joins(spark, shop, written):
    run_and_verify_query(spark, shop, "sales_wide_export")
    assert [written.count(dataset.key) for dataset in DATASETS] == [1, 1, 0, 0]


def test_wide_table_shuffles_fact_rows_once_without_dimension_attributes(
    spark, shop, capsys
):
    star = Star.of_extract(spark, shop)
    wide_df = build_wide_table(
        materialize(star.fact_sales), star.dim_customers, star.dim_products
    )
    wide_df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    fact_inputs = [columns for columns in exchange_inputs if "order_item_id" in columns]
    assert len(fact_inputs) == 1 and not re.search("email|product_name", fact_inputs[0])


@pytest.mark.parametrize("max_block_rows", [10, 1000])
def test_with_dimensions_matches_left_join_semantics(
    spark, monkeypatch, max_block_rows
):
    monkeypatch.setattr(key_blocks, "MAX_BLOCK_ROWS", max_block_rows)
    rows = [
        (key, 1 if key % 3 else key % 7, key % 5 or None) for key in range(-100, 400)
    ]
    rows += [(None, None, None), (None, 2, 3), *rows[::50]]
    shops = [
        (None, "none"),
        (0, None),
        (1, "hot"),
        (2, "one"),
        (2, "other"),
        (99, "unused"),
    ]
    sizes = [(None, 0), (1, 10), (3, 30), (3, 30)]

    def lookup_values(dimension, join_key):
        return [
            value for key, value in dimension if key == join_key and key is not None
        ] or [None]

    dimensions = {
        "shop": create_small_dataframe(spark, shops, "shop bigint, name string"),
        "size": create_small_dataframe(spark, sizes, "size bigint, width int"),
    }
    fact_df = materialize(
        create_small_dataframe(spark, rows, "id bigint, shop bigint, size int")
    )
    joined_df = with_dimensions(fact_df, "id", dimensions)
    expected = [
        (key, shop, size, name, width)
        for key, shop, size in rows
        for name in lookup_values(shops, shop)
        for width in lookup_values(sizes, size)
    ]
    assert joined_df.columns == ["id", "shop", "size", "name", "width"]
    assert_same_rows(joined_df, expected)


def test_write_sample_does_not_shuffle_history_tables(spark, shop, written):
    star = Star.of_extract(spark, shop)
    sample = Warehouse.trial(spark)
    write_sample(star, sample, share=0.5)
    order_ids = {row.order_id for row in sample.history(ORDERS).collect()}
    items = collect_rows(star.history(ORDER_ITEMS))
    expected_ids = {
        item_id for item_id, order_id, *_ in items if order_id in order_ids
    } - {None}
    assert_same_rows(
        sample.history(ORDER_ITEMS), [row for row in items if row[0] in expected_ids]
    )
    assert expected_ids and not {dataset.key for dataset in DATASETS} & set(written)


def test_pagerank_avoids_item_shuffles_above_broadcast_limit(
    spark, monkeypatch, written
):
    pairs = [
        (group, group * step % 90 - 20) for group in range(60) for step in (1, 7, 11)
    ]
    memberships_df = build_memberships(
        create_small_dataframe(spark, pairs, "g bigint, i bigint"), "g", "i"
    )
    expected = collect_rows(pagerank.group_pagerank(memberships_df, 3))
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_ITEMS", 40)
    assert_same_rows(pagerank.group_pagerank(memberships_df, 3), expected)
    assert len(expected) > 40 and "_right_item" not in written


def test_candidates_are_scored_and_ranked_in_one_shuffle(spark, shop, monkeypatch):
    fact_df = materialize(Star.of_extract(spark, shop).fact_sales)
    as_of_date = date(2026, 1, 1)
    with monkeypatch.context() as patch:
        patch.setattr(key_blocks, "MAX_PLAIN_ROWS", 10_000)
        expected = collect_rows(
            recommendations.recommend(fact_df, as_of_date, min_orders=1)
        )
    monkeypatch.setattr(recommendations, "_PAGE", 4)
    result_df = recommendations.recommend(fact_df, as_of_date, min_orders=1)
    assert (
        expected
        and get_shuffle_keys(result_df)[0] == BLOCK_SIZE
        and "customer_id" not in get_shuffle_keys(result_df)
    )
    assert_same_rows(result_df, expected)


def test_high_watermark_filter_classifies_updates_and_inserts_without_shuffle(
    spark, shop
):
    assert (
        get_shuffle_keys(run_and_verify_query(spark, shop, "high_watermark_filter"))
        == []
    )


def test_sales_cube_aggregates_lines_by_customer_in_one_shuffle(spark, shop):
    shuffle_keys = get_shuffle_keys(run_and_verify_query(spark, shop, "sales_cube"))
    assert shuffle_keys[:4] == ["total_level", "customer_id", BLOCK_SIZE, "product_id"]
