"""Test lossless round trips through the entropy coder and the token store."""

import glob
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from afterimage.llm import queries, rans, tokenizing
from afterimage.llm.token_store import read_token_store, write_token_store
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_dirty_documents
from tests.support import sorted_tuples

SKEWED_COUNTS = np.array([10**9, 1, 0, 500, 3])
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "a",
    "'s",
    "'",
    ".",
    "7",
    "é",
    "\x1c",
    "\x85",
    " ",
    " ",
    "…",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def coder() -> rans.RansCoder:
    return rans.RansCoder(rans.scale_frequencies(SKEWED_COUNTS))


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return os.path.join(tokenizer_dir, queries.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_dir) -> tuple[tokenizing.TextEncoder, Tokenizer]:
    path = os.path.join(tokenizer_dir, request.param)
    return tokenizing.TextEncoder(path), Tokenizer.from_file(path)


def expected_rows(
    tokenizer_file: str, rows: list[tuple[int, str | None]], end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = sorted(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    )
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 3, 4]), max_size=200),
    st.integers(1, 9),
    st.integers(1, 5),
    st.data(),
)
def test_decodes_any_block_range_from_checkpoints(coder, tokens, steps, lanes, data):
    block = coder.encode(np.array(tokens, np.int64), steps, lanes)
    start = data.draw(st.integers(0, len(tokens)))
    end = data.draw(st.integers(start, len(tokens)))
    assert (
        coder.decode(block).tolist() == tokens
        and coder.decode(block, start, end).tolist() == tokens[start:end]
    )


def test_encoded_size_is_close_to_entropy_bound():
    tokens = np.minimum(np.random.default_rng(0).zipf(1.3, 2**20), 50_000)
    counts = np.bincount(tokens)
    entropy_bytes = -np.log2(counts[tokens] / len(tokens)).sum() / 8
    assert (
        len(rans.RansCoder(rans.scale_frequencies(counts)).encode(tokens))
        < 1.05 * entropy_bytes
    )


def test_rejects_corrupt_block_wrong_frequency_table_and_unknown_token(coder):
    block = coder.encode(np.array([1, 3, 4] * 50))
    for offset in range(0, len(block), 7):
        with pytest.raises(rans.CorruptBlockError):
            coder.decode(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(rans.CorruptBlockError):
        rans.RansCoder(rans.scale_frequencies(SKEWED_COUNTS[::-1])).decode(block)
    with pytest.raises(ValueError, match="missing from the frequency table"):
        coder.encode(np.array([2]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_full_cache_does_not_change_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_PIECES", 2)
    encoder = tokenizing.TextEncoder(tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for text in ("one two three four", "four three five one two"):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_edge_case_long_and_duplicate_rows_round_trip_in_order(
    spark, tmp_path, tokenizer_file
):
    texts = dict(
        zip(
            range(2**40, -(2**41), -(2**35)),
            [*EDGE_CASE_TEXTS * 4, "A long text. " * 100_000],
        )
    )
    write_token_store(
        make_dirty_documents(make_documents(spark, texts)),
        str(tmp_path),
        tokenizer_file,
        end_id=70_000,
        block_tokens=20,
    )
    expected = expected_rows(tokenizer_file, [*texts.items()] * 2, end_id=70_000)
    assert sorted_tuples(read_token_store(spark, str(tmp_path))) == expected
    assert (
        sorted_tuples(
            read_token_store(spark, str(tmp_path), (expected[4][0], expected[31][0]))
        )
        == expected[4:32]
    )


def test_read_rejects_store_with_missing_block_file(spark, tmp_path, tokenizer_file):
    write_token_store(
        make_documents(spark, EDGE_CASE_TEXTS), str(tmp_path), tokenizer_file, end_id=0
    )
    os.remove(max(glob.glob(f"{tmp_path}/blocks/*.parquet")))
    with pytest.raises(ValueError, match="do not add up"):
        read_token_store(spark, str(tmp_path))


def test_empty_input_writes_empty_store(spark, tmp_path, tokenizer_file):
    write_token_store(
        make_documents(spark, []), str(tmp_path), tokenizer_file, end_id=0
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_token_index_query_matches_tokenizer_output(spark, data_dir, tokenizer_file):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = expected_rows(
        tokenizer_file, list(zip(docs["doc_id"], docs["text"])), queries.EOS_TOKEN_ID
    )
    assert sorted_tuples(queries.token_index(spark, data_dir)) == [
        (*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in expected
    ]
