"""Rows without an id and repeated rows pass through the corpus stages. All texts are made up."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_without_id_and_repeated_rows_keep_their_text(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (8, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    docs = docs.withColumn(corpus_pipeline.ROW_KEY, F.monotonically_increasing_id())
    one_each = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    out = corpus_pipeline.cut_repeats(spark, one_each, "").collect()
    assert sorted(r.text for r in out) == sorted(texts)


def test_whole_pipeline_with_clashing_column_names(spark, scratch):
    rng = random.Random(10)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))

    names = ["id", "taken", "size", "words", "key", "row", "cut", "_id", "_key", "_words", "row_key", "text_id"]
    toxic = [f"{prose(20)} vilewort {prose(20)}" for _ in range(30)]
    texts = toxic + [prose(60) for _ in range(60)] + ["", None, " "]
    texts += [texts[40]] * 3
    rows = [(i, t, "ab"[i % 7 == 0], len(t or ""), *[f"{n}-{i}" for n in names]) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i < 30)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = f"{scratch}/{step}"
        stage(spark, docs, scratch).write.parquet(out)
        docs = spark.read.parquet(out)
        if name == "packing":
            break
        found = docs.collect()
        assert all(r[n] == f"{n}-{r.doc_id}" for r in found for n in names)
        kept = {r.doc_id for r in found}
        assert not kept & set(range(30)) and (name == "source_mix" or kept >= set(range(30, 90)))  # only mixing leaves clean texts out
        copies = len(found)
    pieces = docs.collect()
    assert len({r.text_id for r in pieces}) == copies  # copies made by mixing are told apart
    assert len({(r.text_id, r.piece) for r in pieces}) == len(pieces) and len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)


def test_pipeline_of_an_empty_table_is_empty(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.run(spark, scratch).count() == 0
