"""Fingerprints and components against a plain version over all pairs."""

import random
import re

import pytest
import xxhash

from tidemark.llm import simhash
from tidemark.llm.simhash import simhash_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints):
    component = dict(zip(ids, ids))
    for _ in ids:
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if (x ^ y).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    return component


@pytest.mark.parametrize("longest", [64, 3])
def test_components_equal_those_from_all_pairs(spark, documents, monkeypatch, longest):
    monkeypatch.setattr(simhash, "LONGEST_COMPARED_LIST", longest)
    monkeypatch.setattr(simhash, "_WINDOW", 50)
    draw = random.Random(3)
    texts = [None, "", " \t\n", "one", "One two", "one TWO", "Über Äpfel ÜBER", "über Äpfel über", "no\xa0break no\x1fbreak", "x " * 5000]
    for _ in range(6):
        base = [f"w{draw.randrange(500)}" for _ in range(400)]
        for _ in range(12):  # each copy changes the one before
            texts.append("  ".join(base))
            base[draw.randrange(400)] = f"W{draw.randrange(500)}"
    rows = simhash_components(spark, documents(texts)).collect()
    prints = [plain_fingerprint(text) for text in texts]
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == dict(enumerate(prints))
    found = {row.doc_id: row.component_id for row in rows}
    assert found == plain_components(range(len(texts)), prints) and len(set(found.values())) < len(texts) - 20


def test_fingerprints_at_all_distances(spark):
    draw = random.Random(4)
    base = draw.getrandbits(64)
    values = {base} | {base ^ sum(1 << bit for bit in draw.sample(range(64), draw.randrange(1, 6))) for _ in range(150)}
    signed = [value - 2**64 if value >= 2**63 else value for value in values]
    links = simhash.linked(spark, spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)
    component = plain_components(signed, [value % 2**64 for value in signed])
    reached = dict(zip(signed, signed))
    for _ in signed:
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
    assert reached == component


def test_repeated_and_missing_ids_and_an_empty_table(spark, documents):
    rows = [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (7, "a b c d"), (None, "else")]
    found = simhash_components(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(f"{row.doc_id} {row.component_id}" for row in found) == ["3 3", "3 3", "7 3", "None 3", "None None"]
    assert simhash_components(spark, documents([])).collect() == []
