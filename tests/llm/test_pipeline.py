"""The corpus pipeline on small documents made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.session import scratch_path


def test_decisions_of_all_stages_take_effect(spark):
    draw = random.Random(6)
    prose = lambda n=80: " ".join("".join(draw.choices(["ka", "lo", "mi", "ta", "re"], k=3)) for _ in range(n))
    leak = prose(30)
    texts = [prose() for _ in range(30)]
    texts += [texts[0], texts[1] + " end", f"{prose()} {leak} {prose()}", None, "", "?!", f"{prose()} token='abcdefghijklmnop'"]
    rows = [(n, text, "aa" if n % 2 else "bb", "s", len(text or "")) for n, text in enumerate(texts)]
    folder = scratch_path(spark, "folder")
    documents = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = documents
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns, name
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert docs.count() == len(kept) and sorted(kept) == [*range(30), 33, 34, 35, 36]
    assert kept[36].endswith(" [secret]'") and kept[3] == texts[3]

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in packed}.isdisjoint({30, 31, 32, 33, 34, 35})
    for doc_id in {row.doc_id for row in packed}:
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in sorted(packed) if row.doc_id == doc_id])
        assert tokenizer.decode(ids[:-1].tolist()).split() == tokenizer.decode(tokenizer.encode(kept[doc_id]).ids).split()
