"""Tests for model quality checks, standalone assertions and delivery validation rules."""

from decimal import Decimal

import pytest

from starmill.quality import assertions
from starmill.quality.checks import (
    AcceptedValues,
    Relationship,
    Unique,
    not_null,
    run_checks,
)
from starmill.quality.deliveries import RULES, validate_folder
from starmill.quality.suite import POSITIVE_SALES_VALUES, SALES_AMOUNT, SUITE
from starmill.session import create_small_dataframe
from tests.builders import VALID_DROP, write_drop


def test_rules_and_checks_have_no_duplicates():
    assert len(set(SUITE)) == len(SUITE) == 31
    assert len(set(RULES)) == len(RULES) == 15


def test_nulls_fail_only_not_null_check(spark):
    rows = [(1, "a"), (1, ""), (1, ""), (2, "A"), (None, None), (None, "a")]
    models = {
        "child": create_small_dataframe(spark, rows, "id bigint, label string"),
        "parent": create_small_dataframe(spark, [[2], [None]], "id bigint"),
    }
    checks = [
        *not_null("child", "id", "label"),
        Unique("child", "id"),
        Unique("parent", "id"),
        AcceptedValues("child", "label", ("a",)),
        Relationship("child", "id", "parent"),
    ]
    report = run_checks(checks, models.get)
    assert list(report.failures.values()) == [2, 1, 1, 0, 2, 3]
    assert report.error.startswith("5 of 6 checks failed")


def test_sales_checks_allow_zero_prices_and_reject_rounded_amounts(spark):
    rows = [
        (1, "0.00", "0.00"),
        (0, None, None),
        (None, "-1.00", None),
        (3, "0.33", "1.00"),
    ]
    fact = create_small_dataframe(
        spark,
        [
            (quantity, *(text and Decimal(text) for text in amounts))
            for quantity, *amounts in rows
        ],
        "quantity bigint, unit_price decimal(10,2), sales_amount decimal(31,2)",
    )
    report = run_checks([POSITIVE_SALES_VALUES, SALES_AMOUNT], {"fact_sales": fact}.get)
    assert list(report.failures.values()) == [2, 1]


@pytest.mark.parametrize(
    ("require", "kind", "passing", "failing"),
    [
        (assertions.require_not_null, "string", ["", "NaN"], ["a", None]),
        (assertions.require_not_null, "double", [0.0], [float("nan")]),
        (assertions.require_unique, "int", [1, None], [None, None]),
        (assertions.require_positive, "int", [1, None], [1, 0]),
    ],
)
def test_assertions(spark, require, kind, passing, failing):
    require(
        create_small_dataframe(spark, [[value] for value in passing], f"v {kind}"), "v"
    )
    with pytest.raises(ValueError, match="v has"):
        require(
            create_small_dataframe(spark, [[value] for value in failing], f"v {kind}"),
            "v",
        )


def test_accepted_values_error_lists_unexpected_values(spark):
    df = create_small_dataframe(spark, [["it's"], ["Pending"], [None]], "status string")
    with pytest.raises(ValueError, match=r"such as 'Pending' \(1x\)$"):
        assertions.require_accepted_values(df, "status", ["pending", "it's"])


def test_valid_delivery_passes_validation(spark, tmp_path):
    report = validate_folder(spark, write_drop(tmp_path, **VALID_DROP))
    assert report.succeeded
    assert report.record_counts == {
        name: len(lines) for name, lines in VALID_DROP.items()
    }
    assert report.previews["products"] == ("10", "Lamp", "Decor", "4.50")


def test_unreadable_file_takes_precedence_over_earlier_rule_violation(spark, tmp_path):
    delivery = {**VALID_DROP, "products": ["1,a,b,0", "01,a,b,1"], "order_items": []}
    report = validate_folder(spark, write_drop(tmp_path, **delivery))
    assert [result.failures for result in report.verdicts[3:6]] == [0, 1, 1]
    assert report.error == "not_null on order_id of order_items.csv: empty_file"
