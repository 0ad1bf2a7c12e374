"""Files of coded token ids, in ascending order of documents.

Documents are sorted by id over all files. A row of a file is a segment: the ids and lengths of its
documents, and their token ids as one range-coded run (see :mod:`tidemark.llm.id_coder`). Spark's
own writer commits the files, so a task that runs again leaves no half-written or doubled segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.id_coder import decode, encode
from tidemark.llm.tokens import text_batches, tokenizer

#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 1 << 21


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenise ``documents`` (doc_id, text) and write their ids, ``end_id`` after each, to the new folder ``path``.

    ``vocabulary`` is a byte-level ``tokenizers`` file of at most 65,536 ids. A null text is read as an
    empty one; rows that repeat a doc_id are written each time. Other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary, keeps_spaces=True)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, lengths, parts, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            data = encode(np.concatenate(parts))
            columns = [[part], [number], [held], [np.concatenate(doc_ids)], [np.concatenate(lengths)], [data]]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "segment", "n_ids", "doc_ids", "lengths", "data"])

        for batch in batches:
            texts, names = batch["text"].to_pylist(), batch["doc_id"].to_numpy()
            for start, end in text_batches(texts):
                ids, firsts = encoder.encode(texts[start:end], end_id)
                doc_ids.append(names[start:end])
                lengths.append(np.diff(firsts))
                parts.append(ids.astype(np.uint16))
                held += len(ids)
                if held >= segment_ids:
                    yield segment()
                    number += 1
                    doc_ids, lengths, parts, held = [], [], [], 0
        if held:
            yield segment()

    schema = "part long, segment long, n_ids long, doc_ids array<long>, lengths array<long>, data binary"
    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).orderBy("doc_id")
    ordered.mapInArrow(segments, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (the ids of all documents before it) and ids.

    ``ids`` holds unsigned 32-bit little-endian integers. A damaged block raises an error.
    """
    files = spark.read.parquet(path)
    # Only the sizes of parts and segments take part in the running totals, never their data.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("in_part")).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("part_start") + F.col("in_part")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = decode(batch["data"][row].as_py())
                doc_ids, lengths = batch["doc_ids"][row].values, batch["lengths"][row].values.to_numpy()
                ends = np.cumsum(lengths)
                starts = pa.array(ends - lengths + batch["start"][row].as_py())
                data = pa.array([ids[end - size : end].tobytes() for end, size in zip(ends, lengths)], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids, starts, data], ["doc_id", "start", "ids"])

    rows = files.join(starts, ["part", "segment"]).select("doc_ids", "lengths", "data", "start")
    return rows.mapInArrow(documents, "doc_id long, start long, ids binary")
