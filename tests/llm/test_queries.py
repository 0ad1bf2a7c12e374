"""The named corpus jobs on a small made-up folder, with folds, thresholds and digests worked out separately."""

import base64
import hashlib
import math
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from tidemark.llm import queries

WORDS = {"aa": ["kalo", "mita", "loka", "tami", "kami"], "bb": ["schein", "derung", "einsch", "ungder"]}


def prose(draw, lang, count=40):
    return " ".join(draw.choices(WORDS[lang], k=count))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(12)
    key = "AKIA" + "Q" * 16  # this and all other credentials here are made up for the test
    documents = [(n, prose(draw, "aa" if n % 2 else "bb") + (" vile junk" * 8 if n % 3 == 0 else ""), "aa" if n % 2 else "bb") for n in range(120)]
    documents += [(200, None, None), (201, "", "aa"), (202, f"é {key} password: abcdefghijklm {'0af' * 7}", "aa"), (203, documents[4][1].upper(), None)]
    labels = [(n, int(n % 3 != 0), int(n % 3 == 0)) for n in range(120)]
    vectors = [(n, [draw.gauss(0.02, 0.1) for _ in range(64)], n % 4) for n in range(0, 700, 5)] + [(1000, None, 1), (1005, [0.0] * 64, 2)]
    pages = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://b.example/", None), (3, "http://a.example/x", "<p>é</p>"), (4, "http://a.example/y", "")]
    return {"documents": documents, "labels": labels, "embeddings": vectors, "pages": pages, "benchmark": [(7, documents[8][1]), (8, "no such words at all here")]}


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    schemas = {
        "documents": "doc_id long, text string, lang string", "labels": "doc_id long, quality int, toxic int",
        "embeddings": "vec_id long, embedding array<float>, label int", "pages": "page_id long, url string, html string",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@pytest.mark.parametrize("job,threshold,label", [(queries.toxicity_scores, 0.5, 2), (queries.quality_scores, 0.3, 1)])
def test_scores(spark, folder, rows, job, threshold, label):
    found = {row.doc_id: row for row in job(spark, folder).collect()}
    assert found.keys() == {row[0] for row in rows["documents"]}
    for doc_id, row in found.items():
        assert row.held_out == held_out(doc_id, 5, 0) and 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    tested = [row for row in rows["labels"] if held_out(row[0], 5, 0)]
    assert tested and sum(found[row[0]].predicted == row[label] for row in tested) >= 0.9 * len(tested)


def test_languages(spark, folder, rows):
    found = {row.doc_id: row for row in queries.document_languages(spark, folder).collect()}
    assert all(row.held_out == held_out(doc_id, 4, 2) and 0 <= row.score <= 1 for doc_id, row in found.items())
    assert {doc_id for doc_id, row in found.items() if row.lang_pred == "und"} == {200, 201}
    assert all(found[doc_id].lang_pred == lang for doc_id, _, lang in rows["documents"][:120] if held_out(doc_id, 4, 2))


def test_secrets(spark, folder, rows):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {row.doc_id: row for row in queries.document_secrets(spark, folder).collect()}
    for doc_id, text, _ in rows["documents"]:
        spans = [("assign", m) for m in re.finditer(assign, text or "", re.I | re.A) if len(m[2]) >= 12]
        spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        listed = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted(spans, key=lambda span: span[1].start()))
        row, kinds = found[doc_id], [kind for kind, _ in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    assert found[202].n_assign == found[202].n_access == found[202].n_hex == 1


def test_token_ids(spark, folder, rows):
    library = lambda name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids = lambda tokens, text: tokens.encode(text or "", add_special_tokens=False).ids
    tokens, start = library("byte_bpe_50k.json"), 0
    stored = {row.doc_id: row for row in queries.stored_token_ids(spark, folder).collect()}
    for doc_id, text, _ in sorted(rows["documents"], key=lambda row: row[0]):
        want = [*ids(tokens, text), 0]
        assert (stored[doc_id].start, stored[doc_id].n_tokens, stored[doc_id].ids_crc32) == (start, len(want), crc(want))
        start += len(want)
    tokens, places, pieces = library("word_bpe_49k.json"), {}, {}
    for row in queries.packed_sequences(spark, folder).collect():
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
        pieces.setdefault(row.doc_id, []).append(row)
    for doc_id, text, _ in rows["documents"]:
        want, at = [*ids(tokens, text), 2], 0
        for piece in sorted(pieces[doc_id], key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(want), crc(want[at : at + piece.length]))
            at += piece.length
        assert at == len(want)
    for held in places.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(length for _, length in held[:n]) for n in range(len(held))]
        assert sum(length for _, length in held) <= 4096


def test_vectors(spark, folder, rows):
    usable = {n: vector for n, vector, _ in rows["embeddings"] if vector and any(vector)}
    found = [row for row in queries.vector_neighbours(spark, folder).collect() if row.query_id == 300]
    assert len(found) == 10 and math.isclose(found[0].score, min(math.dist(usable[300], v) for n, v in usable.items() if n != 300), rel_tol=1e-6)
    labels = {n: (label + 1) % 10 if n % 7 == 0 else label for n, _, label in rows["embeddings"]}
    negatives = queries.training_negatives(spark, folder).collect()
    assert negatives and {row.anchor_id % 100 for row in negatives} == {0}
    for row in negatives:
        assert labels[row.anchor_id] == labels[row.positive_id] != labels[row.negative_id]
        assert 80 * row.positive_score <= 100 * row.negative_score <= 100 * row.positive_score
    clusters = queries.vector_clusters(spark, folder).collect()
    assert {row.vec_id for row in clusters} == usable.keys() | {1005} and {row.cluster for row in clusters} <= set(range(40))
    assert {row.inertia for row in clusters} == {sum(row.distance for row in clusters)}


def test_copies_and_passages(spark, folder):
    classes = {row.doc_id: row.class_id for row in queries.duplicate_classes(spark, folder).collect()}
    prints = {row.doc_id: row for row in queries.fingerprint_components(spark, folder).collect()}
    assert classes[203] == 4 and prints[203].fingerprint == prints[4].fingerprint and prints[203].component_id == prints[4].component_id
    assert prints[200].fingerprint == "0" * 16 and prints[201].component_id == prints[200].component_id == 200
    assert {(row.doc_id, row.item_id) for row in queries.benchmark_leaks(spark, folder).collect()} == {(8, 7)}


def test_captures(spark, folder, rows):
    found = {row.page_id: row for row in queries.page_captures(spark, folder).collect()}
    for page_id, _, html in rows["pages"]:
        payload = (html or "").encode()
        later = max(other for other, _, text in rows["pages"] if (text or "").encode() == payload)
        row = found[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if later == page_id else ("revisit", later))
