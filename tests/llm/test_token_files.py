import os
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starmill.llm import queries, tokenizing
from starmill.llm.documents import ARROW_BATCH_BYTES, limit_arrow_batch_size
from starmill.llm.token_files import read_tokens, write_tokens
from starmill.llm.tokenizing import Encoder
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, get_executed_plan, prose, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    "It",
    "'s",
    "'",
    "J",
    "̌",
    "̸",
    "<|endoftext|>",
    "Σ",
    "İ",
    ".",
    ",",
    "!",
    "12",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\0",
    "语",
    "😀",
    "<",
    ";",
    "~",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(tokenizer_path(), 2, by_piece=True)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 300)
    for text in (prose(1, 30), prose(2, 30), prose(1, 40)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_hash_collisions_do_not_change_token_ids(library_ids, monkeypatch):
    monkeypatch.setattr(
        tokenizing, "string_hashes", lambda pieces: np.zeros(len(pieces), np.uint64)
    )
    encoder = Encoder.from_file(tokenizer_path(), 2, by_piece=True)
    for text in (prose(1, 30), prose(1, 40)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  words,\nand more."
    with pytest.raises(ValueError, match="independently"):
        Encoder.from_file(path, 50256, by_piece=True)
    (ids,) = Encoder.from_file(path, 50256).encode(pa.array([text])).to_pylist()
    assert Tokenizer.from_file(path).decode(ids[:-1]) == text and ids[-1] == 50256


def test_edge_case_rows_round_trip_in_order(spark, library_ids, as_if_large):
    rows = [
        (-5, "first"),
        (1, None),
        (2, ""),
        *[(3, "again")] * 40,
        (4, prose(4, 60_000)),
    ]
    rows += [*((n, prose(n, 20)) for n in range(5, 60)), (None, "last")]
    encoded = [library_ids(text) for _, text in rows]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    corpus_df = with_clashing_columns(
        documents(spark, rows[::-1]), "shard", "origin", "ids"
    )
    assert_same_rows(queries.write_and_checksum_tokens(corpus_df), expected)
    assert queries.write_and_checksum_tokens(corpus_df.limit(0)).collect() == []


def test_arrow_batch_size_is_bounded(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    limit_arrow_batch_size()
    texts_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000)"
    )
    sizes = [
        size
        for (size,) in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert len(sizes) > 5 and max(sizes) < 1.1 * ARROW_BATCH_BYTES


def count_scanned_rows(spark, token_dir: str, predicate: str) -> int:
    lookup_df = spark.read.orc(f"{token_dir}/documents").filter(predicate)
    lookup_df.collect()
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_files_have_stripes_indexes_and_bloom_filters(
    spark, configure, tmp_path, library_ids
):
    texts = [prose(n, 40) for n in range(500)]
    corpus_df = documents(spark, [(2 * n, texts[n % 500]) for n in range(9000)])
    token_dir = str(tmp_path)
    encoder = Encoder.from_file(tokenizer_path(), 2, by_piece=True)
    write_tokens(corpus_df, encoder, token_dir, shards=2, stripe_bytes=100_000)
    paths = sorted(tmp_path.glob("documents/*.orc"))
    files = [orc.ORCFile(path) for path in paths]
    stored_ids = [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ]
    assert stored_ids == list(range(0, 18000, 2))
    assert len(files) == 2 and all(
        f.nstripes > 1 and f.row_index_stride == 1000 for f in files
    )

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(paths[0])), options
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert "BLOOM_FILTER_UTF8 column: 1" in footer and footer.count("DIRECT_V2") == 6

    lookup_df = read_tokens(spark, token_dir).filter("doc_id = 10002")
    assert [row.ids for row in lookup_df.collect()] == [library_ids(texts[1])]
    assert "EqualTo(doc_id,10002)" in get_executed_plan(lookup_df)
    assert 0 < count_scanned_rows(spark, token_dir, "doc_id = 10002") <= 1000
    assert (
        count_scanned_rows(spark, token_dir, "doc_id = 10003") == 0
    ), "only the Bloom filter can tell"

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    partition_ids_df = (
        read_tokens(spark, token_dir).selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids_df.count() == sum(file.nstripes for file in files)
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(corpus_df, encoder, token_dir)
