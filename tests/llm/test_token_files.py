"""Test token file contents against the reference tokenizer and verify their layout with the native ORC reader."""

import os
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyarrow import orc
from tokenizers import Tokenizer

from lakeweir.llm import plans, token_files, tokenizing
from lakeweir.llm.token_files import (
    OrcLayout,
    fetch_documents,
    read_tokens,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    load_sample_texts,
)
from tests.support.frames import assert_rows, session_settings

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE_PATH = TOKENIZER_DIR / "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 \u3000'sdlZ1é주😀.<|\u0301",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


def build_expected_rows(texts, tokenizer_path, end_id):
    doc_ids = sorted(texts)
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [texts[doc_id] or "" for doc_id in doc_ids], add_special_tokens=False
    )
    sequences = [[*encoding.ids, end_id] for encoding in encodings]
    return list(
        zip(
            doc_ids,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            sequences,
        )
    )


@pytest.fixture(scope="module")
def encoders():
    return tokenizing.Encoder(BYTE_BPE_PATH.read_text()), Tokenizer.from_file(
        str(BYTE_BPE_PATH)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected


def test_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 100)
    encoder, reference_tokenizer = encoders
    for text in (generate_text(1, 300), generate_text(2, 300), generate_text(1, 300)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference_tokenizer.encode(text).ids
        )


@pytest.mark.parametrize(
    "file",
    [BYTE_BPE_PATH, TOKENIZER_DIR / "word_bpe_49k.json"],
    ids=lambda file: file.stem,
)
def test_edge_case_texts_round_trip_in_doc_id_order(spark, tmp_path, file):
    extra_texts = ["a <|endoftext|> b", "same", "same", generate_text(1, 60_000)]
    texts = {(-3) ** n: text for n, text in enumerate([*EDGE_CASE_TEXTS, *extra_texts])}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(create_corpus_df(spark, texts), str(tmp_path), str(file), end_id=7)
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 3
    assert_rows(read_tokens(spark, str(tmp_path)), build_expected_rows(texts, file, 7))
    fetched_df = fetch_documents(spark, str(tmp_path), [81, 2**62])
    assert_rows(
        fetched_df, [row for row in build_expected_rows(texts, file, 7) if row[0] == 81]
    )
    assert sum(name.endswith(".orc") for name in fetched_df.inputFiles()) == 1
    assert_rows(fetch_documents(spark, str(tmp_path), []), [])


def test_stripes_are_indexed_read_in_parallel_and_pruned(spark, tmp_path):
    docs_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            docs_df,
            str(tmp_path),
            str(BYTE_BPE_PATH),
            0,
            OrcLayout(stripe_bytes=64 << 10),
        )
    [path] = tmp_path.glob("tokens/*.orc")
    orc_file = orc.ORCFile(path)
    assert orc_file.nstripes >= 4 and (
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (1_000, "0.12")

    jvm_apache = spark._jvm.org.apache
    options = jvm_apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm_apache.orc.OrcFile.createReader(
        jvm_apache.hadoop.fs.Path(str(path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert all(kind in footer for kind in ("ROW_INDEX", "BLOOM_FILTER", "DIRECT_V2"))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert (
            read_tokens(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            >= 4
        )

    # Corrupt the first stripe's data so reading it fails. ID 103 is absent but in range, so only the Bloom filter can prune it.
    content = bytearray(path.read_bytes())
    first_stripe = reader.getStripes()[0]
    start = first_stripe.getOffset() + first_stripe.getIndexLength()
    length = first_stripe.getDataLength()
    content[start : start + length] = b"\xff" * length
    path.write_bytes(content)
    (path.parent / f".{path.name}.crc").unlink()
    assert [
        row.doc_id
        for row in fetch_documents(spark, str(tmp_path), [103, 11_000]).collect()
    ] == [11_000]
    with pytest.raises(Py4JJavaError):
        fetch_documents(spark, str(tmp_path), [100]).collect()


def test_token_checksums_match_reference_on_sample_documents(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(token_files, "ENCODE_BYTES", 100_000)
    rows = build_expected_rows(load_sample_texts(data_dir), BYTE_BPE_PATH, 0)
    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)))
        for *metadata, token_ids in rows
    ]
    assert_rows(plans.token_shards(spark, data_dir), expected)
