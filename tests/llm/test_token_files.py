import os
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from dataproof.llm import jobs, token_scan, tokenization
from dataproof.llm.elias_fano import EliasFano, encode_ascending
from dataproof.llm.token_scan import scan_token_files
from dataproof.llm.token_store import read_token_store, write_token_store
from dataproof.llm.tokenization import Encoder, TokenizerConfig
from tests.llm.corpora import (
    documents,
    unpack_token_ids,
    make_edge_case_rows,
    make_reference_encoder,
    generate_prose,
)
from tests.support import evaluate, collect_sorted_rows
from tests.support import settings as session_settings


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_on_cache_overflow(monkeypatch, name):
    monkeypatch.setattr(tokenization, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenization, "_CACHE_IDS", 50)
    encoding = TokenizerConfig(os.path.join(os.environ["TOKENIZER_DIR"], name), 1)
    encoder = Encoder(Path(encoding.tokenizer_file).read_text("utf-8"), 1)
    encode = make_reference_encoder(encoding)
    fragments = st.sampled_from(
        [" ", "\n", " ", "́", "'s", "Σ", "a", "\1", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None)
    @given(
        st.lists(st.none() | st.lists(fragments | st.text()).map("".join), min_size=1)
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == list(map(encode, texts))

    assert_matches_reference()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=700).map(sorted)
)
def test_elias_fano_round_trip(numbers):
    encoded = EliasFano(b"..." + encode_ascending(np.array(numbers, np.uint64)), 3)
    assert encoded.select(np.arange(len(encoded))).tolist() == numbers


def test_encoded_boundaries_are_near_optimal_size():
    boundaries = np.random.default_rng(0).integers(1, 2_000, 50_000).cumsum()
    data = encode_ascending(boundaries)
    assert 8 * len(data) / len(boundaries) < np.log2(1_000) + 2.5
    assert (EliasFano(data).select(np.arange(0, 50_000, 7)) == boundaries[::7]).all()


@pytest.mark.parametrize("end_id, width", [(1, 2), (70_000, 4)])
def test_store_round_trip(spark, tmp_path, end_id, width):
    rows = [(7 * i, generate_prose(i, i)) for i in range(140)] + make_edge_case_rows()
    encoding = replace(jobs.default_encoding(), end_id=end_id)
    store_dir = f"{tmp_path}/a store"
    write_token_store(documents(spark, rows), store_dir, encoding, shard_tokens=100)
    hashes = dict(
        zip(rows, evaluate(spark, "doc_id long, text string", rows, F.xxhash64("text")))
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], hashes[row]))
    encoded = list(map(make_reference_encoder(encoding), (text for _, text in rows)))
    starts = [0, *accumulate(map(len, encoded))]
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.ids"))
        == width * starts[-1]
    )
    # Simulate an orphan file left by a failed task.
    Path(store_dir, "shards", "lost.ids").write_bytes(b"\1\2\3")

    def read_rows(*id_range):
        stored_rows = read_token_store(spark, store_dir, id_range).collect()
        return sorted(
            ((*row[:3], unpack_token_ids(row.ids)) for row in stored_rows),
            key=lambda row: row[1],
        )

    assert read_rows() == expected
    assert read_rows(20, 700) == [row for row in expected if 20 <= (row[0] or 0) <= 700]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), store_dir, encoding)


@pytest.mark.parametrize("texts", [1, 4_000], ids=["repeated row", "repeated id"])
def test_skewed_doc_id_is_written_by_multiple_tasks(spark, tmp_path, texts):
    docs = spark.range(4_000, numPartitions=8).selectExpr(
        "7 as doc_id", f"id % {texts} as text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_store(docs, str(tmp_path), jobs.default_encoding())
    assert (
        spark.read.parquet(f"{tmp_path}/manifest").agg(F.max("n_docs")).first()[0]
        <= 1_000
    )
    stored = read_token_store(spark, str(tmp_path))
    starts, lengths = zip(*collect_sorted_rows(stored.select("start", "n_tokens")))
    assert len(starts) == 4_000 and starts == (0, *accumulate(lengths[:-1]))


def test_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), jobs.default_encoding())
    assert read_token_store(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("block_tokens, id_type", [(7, "<u2"), (1_000, ">u4")])
def test_scan_reassembles_documents_across_blocks(
    spark, tmp_path, monkeypatch, block_tokens, id_type
):
    monkeypatch.setattr(token_scan, "_BLOCKS_PER_STRETCH", 5)
    files = {"a.bin": [7, 1, 1, 5, 3_000, 14, 2], "in/_b 1.bin": [1, 40, 8]}
    files |= {"c.bin": [30], "d.bin": []}
    (tmp_path / "in").mkdir()
    (tmp_path / "notes.txt").write_text("odd")
    expected = []
    for name, lengths in files.items():
        ids = [token for length in lengths for token in [*[9 << 8] * (length - 1), 9]]
        is_terminated = name == "a.bin"
        np.array(ids if is_terminated or not ids else [*ids[:-1], 0], id_type).tofile(
            tmp_path / name
        )
        for doc_index, (start, length) in enumerate(
            zip([0, *accumulate(lengths)], lengths)
        ):
            expected.append(
                (
                    name,
                    doc_index,
                    start,
                    length,
                    is_terminated or doc_index < len(lengths) - 1,
                )
            )
    actual = scan_token_files(
        spark, str(tmp_path), 9, id_type, block_tokens=block_tokens
    )
    assert collect_sorted_rows(actual) == sorted(expected)


def test_scan_handles_empty_directory_and_rejects_truncated_file(spark, tmp_path):
    assert scan_token_files(spark, str(tmp_path), 9).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"\1\0\2")
    with pytest.raises(PythonException, match="middle of an id"):
        scan_token_files(spark, str(tmp_path), 9)
