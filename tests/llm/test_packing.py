"""Packed sequences hold every id once, in order, and are nearly free of padding."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.packing import pack_documents, step_groups
from tidemark.llm.tokens import PieceTokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", "  a  b\n\n c\t d don't  ", "<|endoftext|> x", "é É  \x1cy ΣΑΣ, Σ", "word's###'s 'll", "a b c d " * 9000]


def whole_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_pieces_give_the_ids_of_whole_texts():
    for vocabulary, keeps_spaces in ((VOCABULARY, False), (BYTE_VOCABULARY, True)):
        ids, firsts = PieceTokenizer(vocabulary, keeps_spaces).encode(ODD, 7)
        found = [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])]
        assert found == [[*want, 7] for want in whole_ids(vocabulary, ODD)]


def test_every_id_lies_in_one_piece_and_windows_are_full(documents):
    texts = ODD + [f"some words number {n} " * (n % 90) for n in range(300)]
    rows = pack_documents(documents(texts), VOCABULARY, end_id=2).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for number, want in enumerate(whole_ids(VOCABULARY, texts)):
        pieces = sorted(by_document[number], key=lambda row: row.start)
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in pieces]).tolist()
        assert ids == [*want, 2]
        assert [row.start for row in pieces] == np.cumsum([0] + [len(row.ids) // 4 for row in pieces])[:-1].tolist()
        assert {row.doc_tokens for row in pieces} == {len(want) + 1}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda row: row.offset)
        ends = np.cumsum([0] + [len(row.ids) // 4 for row in pieces])
        assert [row.offset for row in pieces] == ends[:-1].tolist()
        assert {row.tier for row in pieces} == {ends[-1]} and ends[-1] <= 4096 and ends[-1].bit_count() == 1


def test_an_empty_table_gives_no_sequences(documents):
    assert pack_documents(documents([]), VOCABULARY, end_id=2).count() == 0


def test_steps_hold_equal_tokens():
    sizes = [4096] * 30 + [512] * 64 + [256] * 16
    loads = defaultdict(int)
    for size, step in zip(sizes, step_groups(sizes, 40_000)):
        loads[step] += size
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) <= 512
