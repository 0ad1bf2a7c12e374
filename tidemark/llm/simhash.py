"""Near copies by SimHash fingerprints of three-word shingles.

Fingerprints are linked at two or fewer differing bits. Two such fingerprints agree in at least six of their
eight bytes, so they are found through an inverted index over byte positions: for each pair of fingerprints in
a posting list the equal bytes are tallied, pairs with six or more are kept, and their bits are compared.

A list for a single byte would hold a 256th of all fingerprints. Each list is therefore kept for four bytes at
their positions, those of two of the four adjacent byte pairs: at most two byte pairs can differ, so two others
agree. Lists that are still long (large groups of near copies) are never compared in pairs. Their fingerprints
are linked through the values one bit away from them: two fingerprints have one in common exactly if they
differ in at most two bits, and no value is one bit away from more than 64 fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.session import stored

SHINGLE_WORDS = 3
SEED = 42
MOST_DIFFERING_BITS = 2
LEAST_SHARED_BYTES = 8 - MOST_DIFFERING_BITS
#: Fingerprints of longer posting lists are linked through values one bit away.
LONGEST_COMPARED_LIST = 64

_SPACE = re.compile(rb"[ \t-\r]")
_WINDOW = 1 << 20


def simhash_components(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The fingerprint and the component of every row of ``documents`` (doc_id, text; other columns are ignored).

    Returns doc_id, fingerprint (a signed 64-bit number) and component_id, the smallest doc_id reachable over
    links, the row's own included. Null and empty texts have fingerprint zero and are linked like any other.
    A repeated doc_id gives a row each time. Rows without a doc_id link others, but give no component its name.
    An empty table gives an empty result.
    """
    signed = stored(spark, fingerprints(documents), "fingerprints")
    nodes = stored(spark, signed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    classes = connected_components(spark, linked(spark, nodes.select("fingerprint")))
    classes = classes.withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = grouped.groupBy("component").agg(F.min("node").alias("component_id"))
    named = grouped.join(named, "component").select("fingerprint", "component_id")
    # Comparing the key as a struct shuffles both sides, so that a text with very many copies can be split.
    named = named.select(F.struct("fingerprint").alias("key"), "component_id")
    rows = signed.withColumn("key", F.struct("fingerprint")).join(named, "key")
    return rows.select("doc_id", "fingerprint", "component_id")


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"") for text in batch["text"]]
            columns = [batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint"])

    # The words are told apart byte by byte, so the text is never decoded.
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(signed, "doc_id long, fingerprint long")


def fingerprint(text: bytes) -> int:
    """The bits that are set in over half of the hashes of a text's shingles."""
    total, counts = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text):
        total += len(hashes)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of all runs of three words, repeats included, a window of text at a time.

    Letters A to Z are lower-cased. A text of fewer words has one shingle of all its words; one without words has none.
    """
    at, words, whole = 0, [], True
    while at < len(text):
        gap = _SPACE.search(text, at + _WINDOW)
        end = gap.start() if gap else len(text)
        words += text[at:end].lower().split()
        if len(words) >= SHINGLE_WORDS or (words and whole and end == len(text)):
            joined = b" ".join(words)
            bounds = np.cumsum([0, *(len(word) + 1 for word in words)])
            ends = bounds[min(SHINGLE_WORDS, len(words)) :] - 1
            pieces = (joined[a:b] for a, b in zip(bounds.tolist(), ends.tolist()))
            yield np.fromiter((xxhash.xxh64_intdigest(piece, SEED) for piece in pieces), np.uint64, len(ends))
            words, whole = words[1 - SHINGLE_WORDS :], False
        at = end


def linked(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints with at most two differing bits."""
    pairs = [F.shiftrightunsigned("fingerprint", 16 * place).bitwiseAND(F.lit(0xFFFF)) for place in range(4)]
    keys = [
        F.lit(number << 32).bitwiseOR(F.shiftleft(pairs[a], 16)).bitwiseOR(pairs[b])
        for number, (a, b) in enumerate(combinations(range(4), 2))
    ]
    posted = found.select("fingerprint", F.explode(F.array(*keys)).alias("list"))
    lists = posted.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    posted = stored(spark, posted.join(lists, "list"), "posting-lists")

    short = posted.where(F.col("length") <= LONGEST_COMPARED_LIST).select("list", "fingerprint")
    near = short.toDF("list", "a").join(short.toDF("list", "b"), "list").where("a < b").select("a", "b", F.expr("a ^ b").alias("differing"))
    near = near.where(shared_bytes(F.col("differing")) >= LEAST_SHARED_BYTES)
    near = near.where(F.bit_count("differing") <= MOST_DIFFERING_BITS).select("a", "b")

    crowded = posted.where(F.col("length") > LONGEST_COMPARED_LIST).select("fingerprint").distinct()
    around = F.expr("concat(array(fingerprint), transform(sequence(0, 63), place -> fingerprint ^ shiftleft(1L, place)))")
    met = crowded.select("fingerprint", F.explode(around).alias("value")).groupBy("value")
    met = met.agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("others"))
    through = met.select("a", F.explode("others").alias("b")).where("a <> b")
    return near.union(through).distinct()


def shared_bytes(differing: Column) -> Column:
    """In how many of eight positions two numbers have equal bytes, from the bits in which they differ."""
    equal = [(F.shiftrightunsigned(differing, 8 * place).bitwiseAND(F.lit(255)) == 0).cast("int") for place in range(8)]
    return sum(equal[1:], equal[0])
