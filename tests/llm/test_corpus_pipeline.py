"""What the stages of the corpus pipeline hand on."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from posada.llm import tokens


def test_packed_sequences_can_be_read_back(spark):
    texts = {1: "a short text", 2: "another one\nof two lines"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    encoding = tokens.load_encoding(tokens.read_vocabulary())
    found = {doc: b"" for doc in texts}
    for piece in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "start").collect():
        found[piece["doc_id"]] += piece["token_bytes"]
    assert {doc: encoding.decode(np.frombuffer(ids, dtype="<u4")[:-1].tolist()) for doc, ids in found.items()} == texts


def test_every_stage_takes_odd_rows_and_clashing_columns(spark, sf0001, tmp_path):
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up rows: no id, no text, no words, a long text, and one row many times.
    prose = given.where("n_chars BETWEEN 500 AND 2000").orderBy("doc_id").first()["text"]
    odd = [(None, prose), (None, None), (-1, None), (-2, ""), (-3, " \n"), (-4, "word " * 50_000), *[(-5, prose + " End.")] * 40]
    odd = spark.createDataFrame(odd, "doc_id bigint, text string")
    docs = given.unionByName(odd, allowMissingColumns=True).selectExpr(
        "*", "1 AS row", "'x' AS kept", "2 AS tokens", "3 AS probability", "4 AS line", "5 AS `a.b`")
    for table, name in ((docs, "odd"), (docs.where("false"), "empty")):
        columns = table.columns
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            before = table.count()
            path = f"{tmp_path}/{name}{number}"
            stage(spark, table, "").write.parquet(path)
            table = spark.read.parquet(path)
            if number < len(corpus_pipeline.STAGES) - 1:
                assert table.columns == columns and table.count() <= before
        assert (table.count() > 100) == (name == "odd")
        assert table.where("doc_id = -5 AND start = 0").count() <= 1
