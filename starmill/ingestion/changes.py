"""Change detection between incoming records and the stored history."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from starmill.datasets import Dataset, FieldType
from starmill.functions.columns import comma_join, to_aliased_columns, record
from starmill.functions.parsing import is_bad_value, parse
from starmill.functions.text import text_form
from starmill.operators.joins import skew_join
from starmill.operators.key_ranges import filter_by_key_ranges
from starmill.operators.versions import get_latest_versions
from starmill.session import materialize
from starmill.sources.landing import LandedFile
from starmill.sources.records import read_by_position


def changed_records(
    records: DataFrame, history: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the unparsed records that are new or differ from their key's current version.

    Adds ``business_key``, ``change_type`` (``new`` or ``changed``) and ``changed_columns``.

    Incoming and stored values are compared as strings, before cleaning and with nulls treated as
    empty. Differences in case, whitespace or format (``4.5`` vs. ``4.50``) count as changes. Null
    keys are always new, and duplicate keys are compared only with the history, not each other.

    The history scan is pruned to ranges containing incoming keys, so cost scales with the file
    rather than the history. The keys are read eagerly, so ``records`` should be materialized.
    """
    incoming = records.selectExpr(
        "*", f"{parse(dataset.key, FieldType.INTEGER)} AS business_key"
    )
    pruned_history = filter_by_key_ranges(
        history, incoming.selectExpr(f"business_key AS {dataset.key}")
    )
    string_exprs = {name: text_form(name) for name in dataset.attribute_names}
    current = get_latest_versions(pruned_history, dataset).selectExpr(
        f"{dataset.key} AS business_key", f"{record(**string_exprs)} AS _stored"
    )
    changed_column_exprs = comma_join(
        f"CASE WHEN ifnull({name}, '') != ifnull(_stored.{name}, '') THEN '{name}' END"
        for name in dataset.attribute_names
    )
    return (
        skew_join(incoming, current, "business_key", "left")
        .selectExpr(
            "* EXCEPT (_stored)",
            "IF(_stored IS NULL, 'new', 'changed') AS change_type",
            f"IF(_stored IS NULL, NULL, concat_ws(',', {changed_column_exprs})) AS changed_columns",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def read_loadable_records(
    spark: SparkSession, files: Sequence[LandedFile], dataset: Dataset
) -> DataFrame:
    """Read and materialize the dataset's records, excluding any file with an unparseable value."""
    has_invalid_value = " OR ".join(map(is_bad_value, dataset.typed_fields))
    observation = Observation()
    records = (
        read_by_position(spark, files, dataset)
        .selectExpr("*", f"IF({has_invalid_value}, drop, NULL) AS _rejected")
        .observe(
            observation, *to_aliased_columns(rejected="to_json(collect_set(_rejected))")
        )
    )
    materialized = materialize(records.drop("_rejected"))
    return materialized.filter(
        ~materialized["drop"].isin(json.loads(observation.get["rejected"]))
    )
