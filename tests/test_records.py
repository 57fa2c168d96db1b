"""Tests for source file discovery, hashing, reading and parsing. Corrupt values are synthetic."""

import hashlib
import random
from datetime import date
from decimal import Decimal

import pytest

from starmill.datasets import ORDERS, PRODUCTS, FieldType
from starmill.functions.parsing import normalize_key, is_positive_number, parse
from starmill.ingestion.inference import EmptyFileError, inspect_drops, read_inferred
from starmill.ingestion.loader import ingest_folder
from starmill.ingestion.quarantine import QUARANTINE, quarantine_files
from starmill.session import create_small_dataframe
from starmill.sources.archive import restore_extract
from starmill.sources.fingerprint import compute_fingerprints
from starmill.sources.landing import list_all_files, list_dataset_files
from starmill.sources.records import read_by_position, read_numbered_lines
from tests.builders import HEADERS, write_drop, write_extract
from tests.compare import assert_same_rows
from tests.naive_pipeline import read_drops


def evaluate(spark, expression, texts):
    df = create_small_dataframe(spark, [[text] for text in texts], "text string")
    return dict(df.selectExpr("text", expression).collect())


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            FieldType.INTEGER,
            {"007": 7, "+5": 5, "-0": 0, str(-(2**63)): -(2**63), "0" * 30 + "1": 1},
            [str(2**63), " 1", "1 ", "1.0", "1e3", "٣", "1\N{LINE SEPARATOR}", "-"],
        ),
        (
            FieldType.PRICE,
            {
                "4.5": Decimal("4.50"),
                "0.125": Decimal("0.13"),
                "-0.125": Decimal("-0.13"),
            },
            ["99999999.995", "123456789", ".5", "5.", "1e2", "NaN", "9" * 50],
        ),
        (
            FieldType.DATE,
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            ["2025-02-29", "2025", "2025-1-1", "0000-01-01", "2025-01-01 00:00:00"],
        ),
    ],
)
def test_parsing_is_strict(spark, kind, good, bad):
    assert evaluate(spark, parse("text", kind), [*good, *bad]) == good | dict.fromkeys(
        bad
    )


def test_is_positive_number_handles_arbitrary_precision(spark):
    tiny = "0." + "0" * 400 + "1"
    expected = {
        tiny: True,
        "+10": True,
        "0.00": False,
        "-1": False,
        "1x": False,
        None: None,
    }
    assert evaluate(spark, is_positive_number("text"), expected) == expected


def test_equal_integers_normalize_to_same_key(spark):
    expected = {"007": "7", "+7": "7", " 7": " 7", "x": "x", None: None}
    assert evaluate(spark, normalize_key("text"), expected) == expected


def test_lists_only_top_level_files_with_exact_dataset_names(spark, tmp_path):
    write_drop(tmp_path, order_items=[], products=[])
    write_drop(tmp_path / "archive", orders=[])
    (tmp_path / "Orders.csv").touch()
    (tmp_path / "customers.csv").mkdir()
    files = list_dataset_files(spark, [str(tmp_path)])
    assert [file.name for file in files] == ["products.csv", "order_items.csv"]
    with pytest.raises(FileNotFoundError):
        list_dataset_files(spark, [str(tmp_path / "absent")])


def test_hashes_cover_all_bytes_of_any_file(spark, tmp_path):
    contents = {
        "empty": b"",
        "_hidden é+%20.csv": b"abc",
        "not really.gz": bytes(range(256)) * 9,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    fingerprints = compute_fingerprints(
        spark, list_all_files(spark, [str(tmp_path)]), chunk_bytes=100
    )
    assert_same_rows(
        fingerprints.drop("drop"),
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in contents.items()
        ],
    )


def test_fields_are_read_by_position_without_cleaning(spark, tmp_path):
    lines = ['1," a,""b"" ",in\\out,4.5', "", " \t", "2", '3,"",,0,extra', "#4,null"]
    folders = [
        write_drop(tmp_path / name, products=lines) for name in ("a+b [1]", "é %41")
    ]
    records = [
        ("1", ' a,"b" ', "in\\out", "4.5"),
        ("2", None, None, None),
        ("3", None, None, "0"),
        ("#4", "null", None, None),
    ]
    assert_same_rows(
        read_by_position(spark, list_dataset_files(spark, folders), PRODUCTS),
        [(drop, *record) for drop in ("a+b [1]", "é %41") for record in records],
    )


def test_properly_quoted_text_round_trips_through_loading_and_quarantine(
    spark, tmp_path
):
    rng = random.Random(8)
    alphabet = [
        '"',
        '"',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "a",
        "é",
        "😀",
        "\0",
        "\x85",
        "\ufeff",
        "'",
    ]

    def to_csv_field(text):
        needs_quotes = text.startswith('"') or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(6)))

    records = [(key, generate_text(), generate_text()) for key in range(3000)]
    lines = [
        f"{key},{to_csv_field(name)},{to_csv_field(category)}"
        for key, name, category in records
    ]
    files = list_dataset_files(spark, [write_drop(tmp_path / "drop", products=lines)])
    expected = [
        (key, name or None, category or None) for key, name, category in records
    ]
    typed_df = quarantine_files(spark, files, str(tmp_path / "sorted"))[
        PRODUCTS.name
    ].read()
    for df in (read_by_position(spark, files, PRODUCTS), typed_df):
        assert_same_rows(
            df.selectExpr("int(product_id)", "product_name", "category"), expected
        )


@pytest.mark.parametrize(
    ("lines", "records", "bad_line"),
    [
        ([HEADERS["orders"], "1", "\x1a"], 2, 3),
        ([HEADERS["orders"], "\x0c", "1"], 2, 2),
        ([HEADERS["orders"], "1", " ", "\0"], 2, 4),
        (["\x0c", "1", "2"], 2, None),
        (["", "1", "2"], 2, None),
        (["1", "1", "1"], 2, None),
        (
            [
                HEADERS["orders"],
                "1,2,,new" + ",x" * 21_000,
                '2,3,,"a"' + ',"x"' * 21_000,
            ],
            2,
            None,
        ),
        (
            [HEADERS["orders"], '1,2,,"' + 'long ""quoted"", text' * 20_000 + '"'],
            1,
            None,
        ),
        ([HEADERS["orders"], *map(str, range(30_000))], 30_000, None),
        (
            [HEADERS["orders"], *map(str, range(30_000)), HEADERS["orders"]],
            30_001,
            30_002,
        ),
    ],
)
def test_load_fails_if_and_only_if_rows_are_quarantined(
    spark, configure, warehouse, tmp_path, lines, records, bad_line
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "30k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "orders.csv").write_text("".join(f"{line}\n" for line in lines))
    files = list_dataset_files(spark, [str(tmp_path)])
    assert read_by_position(spark, files, ORDERS).count() == records
    rejected = quarantine_files(spark, files, str(tmp_path / "sorted"))[
        QUARANTINE
    ].read()
    assert {row.line_no for row in rejected.collect()} == (
        {bad_line} if bad_line else set()
    )
    run = ingest_folder(warehouse, str(tmp_path))
    assert (run.succeeded, run.rows_loaded) == (
        (False, 0) if bad_line else (True, records)
    )


def test_reads_crlf_files_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "orders.csv").write_bytes(
        b"\xef\xbb\xbforder_id,status\r\n1,pending\r\n2,done"
    )
    df = read_inferred(spark, str(tmp_path), "orders.csv")
    assert df.dtypes == [("order_id", "bigint"), ("status", "string")]
    assert_same_rows(df, [(1, "pending"), (2, "done")])


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = ["" if n % 7 == 0 else f"{n},1,2025-01-01,pending" for n in range(150)]
    files = list_dataset_files(spark, [write_drop(tmp_path, orders=lines)])
    numbered_lines = read_numbered_lines(spark, files).select("line_no", "line_text")
    assert_same_rows(numbered_lines, enumerate([HEADERS["orders"], *lines], start=1))


def test_missing_and_empty_files_raise_distinct_errors(spark, tmp_path):
    folder = write_drop(tmp_path, customers=[""], products=["1,a,b,2.5"], orders=["1"])
    columns, errors = inspect_drops(spark, [folder])
    assert [type(error) for error in errors] == [EmptyFileError, FileNotFoundError]
    assert columns.count() == 8
    with pytest.raises(EmptyFileError):
        read_inferred(spark, folder, "customers.csv")
    with pytest.raises(FileNotFoundError):
        read_inferred(spark, folder, "order_items.csv")


def test_every_record_is_either_parsed_or_quarantined(spark, tmp_path):
    folder = write_drop(
        tmp_path / "drop", orders=["1,2,2025-01-01,ok", "", "x,2,soon,ok", "3"]
    )
    tables = quarantine_files(
        spark, list_dataset_files(spark, [folder]), str(tmp_path / "sorted")
    )
    assert_same_rows(
        tables[ORDERS.name].read().drop("drop", "file_name"),
        [(2, 1, 2, date(2025, 1, 1), "ok"), (5, 3, None, None, None)],
    )
    assert_same_rows(
        tables[QUARANTINE]
        .read()
        .select("line_no", "column_name", "expected_type", "bad_value"),
        [(4, "order_id", "integer", "x"), (4, "order_date", "date", "soon")],
    )


def test_restored_files_match_archived_bytes(spark, as_if_large, messy_shop, tmp_path):
    restore_extract(spark, messy_shop, str(tmp_path))
    for drop_no, files in read_drops(messy_shop).items():
        for path, content in files.items():
            assert (tmp_path / f"{drop_no:06d}" / path).read_bytes() == content.encode()


def test_restore_rejects_path_traversal(spark, tmp_path):
    extract = write_extract(tmp_path, drops=[{"../../escaped.csv": ["header"]}])
    with pytest.raises(ValueError, match="within its drop"):
        restore_extract(spark, extract, str(tmp_path / "landing"))
