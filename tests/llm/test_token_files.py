"""Coded ids come back exactly."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.id_coder import BLOCK_IDS, decode, encode
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.session import scratch_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 3 * BLOCK_IDS), st.integers(1, 65_536), st.integers(1, 500), st.integers(0, 9))
def test_segments_round_trip(count, kinds, period, seed):
    ids = np.resize(np.random.default_rng(seed).integers(0, kinds, period), count).astype(np.uint32)
    assert np.array_equal(decode(encode(ids)), ids)


def test_damage_is_noticed_and_repetition_costs_little():
    ids = np.resize(np.arange(90, dtype=np.uint32), 40_000)
    data = encode(ids)
    assert len(data) < 10_000
    with pytest.raises((ValueError, IndexError)):
        decode(data[:-300] + bytes(299) + b"x")


def test_documents_are_read_back_in_order(spark, documents):
    texts = [None, "", " two  words\n", "<|endoftext|>", "many " * 20_000] + [f"text {n}" for n in range(50)]
    path = scratch_path(spark, "ids")
    write_token_files(documents(texts), path, VOCABULARY, end_id=0, segment_ids=60)
    rows = sorted(read_token_files(spark, path).collect())
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    start = 0
    for number, (row, text) in enumerate(zip(rows, texts, strict=True)):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (number, start, zlib.crc32(want))
        start += len(want) // 4
    path = scratch_path(spark, "ids")
    write_token_files(documents([]), path, VOCABULARY, end_id=0)
    assert read_token_files(spark, path).count() == 0
