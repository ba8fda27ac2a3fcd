import os
import zlib
from itertools import combinations_with_replacement, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ballotry.llm.plans import token_files
from ballotry.llm.tokens.file_format import read_frames, read_header
from ballotry.llm.tokens.huffman import HuffmanCode, limited_code_lengths
from ballotry.llm.tokens.shards import read_token_files, write_token_files
from ballotry.llm.tokens.tokenizing import TextEncoder
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    prose,
    read_rows,
)

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000a7.,é中😀\x00",
    "  ",
    "'s",
    "'",
    " the",
    "<|endoftext|>",
]


def expected_rows(rows):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_plan_matches_reference_tokenizer(spark, sample_dir):
    expected = expected_rows(
        sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert to_multiset(token_files(spark, sample_dir)) == to_multiset(
        (*row[:3], zlib.crc32(row[3])) for row in expected
    )


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    rows = [(n - 9, prose(n, n)) for n in range(300)]
    rows += [row for row in make_edge_case_documents() if "other" not in (row[1] or "")]
    path = str(tmp_path / "with space %20")
    write_options = {"max_code_bits": 12, "block_tokens": 50, "file_tokens": 20_000}
    manifest_df = write_token_files(
        make_df(spark, rows), path, BYTE_BPE, 2, **write_options
    )
    expected = list(expected_rows(rows))
    assert manifest_df.count() > 3 and to_multiset(
        read_token_files(spark, path)
    ) == to_multiset(expected)
    assert to_multiset(
        read_token_files(spark, path, from_token=expected[200][1] + 1)
    ) == to_multiset(expected[200:])
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, rows), path, BYTE_BPE, 2)


def test_preserves_custom_sort_order_and_detects_corruption(spark, tmp_path):
    documents_df = make_df(spark, [(1, "a"), (2, "b c")])
    file_name = (
        write_token_files(
            documents_df, str(tmp_path), BYTE_BPE, 70_000, order=-col("doc_id")
        )
        .first()
        .file
    )
    assert to_multiset(
        read_token_files(spark, str(tmp_path)).drop("ids")
    ) == to_multiset([(2, 0, 3), (1, 3, 2)])
    # Flip one bit to simulate file corruption.
    content = bytearray(Path(tmp_path, "files", file_name).read_bytes())
    content[-1] ^= 1
    stream = pa.BufferReader(bytes(content))
    read_header(stream)
    with pytest.raises(ValueError, match="damaged"):
        list(read_frames(stream))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert (
        write_token_files(make_df(spark, []), str(tmp_path), BYTE_BPE, 2).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["by pieces", "whole"])
def test_cached_encoding_matches_full_text_tokenization(path):
    encoder = TextEncoder(path, memory_bytes=5000)
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_encoder_matches_tokenizer_on_all_edge_case_fragment_triples():
    texts = ["".join(parts) for parts in product(FRAGMENTS, repeat=3)]
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    ids, offsets = TextEncoder(BYTE_BPE).encode(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1])):
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=8), st.integers(3, 7))
def test_length_limited_codes_are_optimal(counts, max_bits):
    counts = np.array(sorted(counts, reverse=True))
    lengths = limited_code_lengths(counts, max_bits)
    codes = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    assert lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    assert counts @ lengths == min(
        counts @ code for code in codes if sum(0.5**bits for bits in code) <= 1
    )


def test_huffman_code_is_canonical():
    data, _, _ = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), 8).encode(
        np.array([1, 4, 0, 3]), np.array([4])
    )
    assert (
        "".join(f"{byte:08b}" for byte in data)
        == "0" + "10" + "110" + "111" + "0000000"
    )


def test_block_decodes_independently_from_its_checkpoint():
    ids = np.random.default_rng(5).zipf(1.3, 1000) % 300
    code = HuffmanCode(limited_code_lengths(np.bincount(ids), 8), 64)
    data, _, checkpoints = code.encode(ids, np.array([1000]))
    byte_offset, bit_offset = divmod(int(checkpoints[7]), 8)
    assert (
        code.decode_blocks(
            data[byte_offset:], np.array([bit_offset]), np.array([64])
        ).tolist()
        == ids[448:512].tolist()
    )


def test_skewed_id_rows_are_split_across_files(spark, tmp_path):
    rows = (
        [(7, "equal row")] * 600
        + [(None, f"text {n}") for n in range(600)]
        + [(n, "own") for n in range(600)]
    )
    manifest_df = write_token_files(
        make_df(spark, rows), str(tmp_path), BYTE_BPE, 2, file_tokens=400
    )
    assert max(row.n_tokens for row in manifest_df.collect()) < 1000
    written_ids = [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ]
    assert written_ids == sorted([7] * 600 + list(range(600))) + [None] * 600
