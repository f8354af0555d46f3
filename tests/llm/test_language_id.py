"""Languages of held-out texts, learned from small made-up corpora."""

import os
import random

from pyspark.sql import functions as F

from ordermill.llm import language_id


def test_held_out_texts_get_their_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    languages = language_id.learn(docs.where(~held_out))
    found = language_id.predict(docs.where(held_out), languages, {"lang": F.col("lang")}).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95
    assert found["score"].between(0, 1).all()


def test_many_languages_odd_texts_and_empty_tables(spark):
    rng = random.Random(3)
    alphabets = {f"l{i:02}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyzéßñж", 7)) for i in range(11)}
    text = lambda a: " ".join("".join(rng.choices(a, k=rng.randrange(3, 9))) for _ in range(80))
    rows = [(100 * n + i, text(a), lang, 0.5) for n, (lang, a) in enumerate(alphabets.items()) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double")
    languages = language_id.learn(docs.where("doc_id % 4 > 0"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "日本"), (5, "Q"), (None, rows[0][1] * 500)], "doc_id bigint, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(odd, languages).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "l00", 5: "l00", None: "l00"}
    right = {r.doc_id: r.lang_pred for r in language_id.predict(docs.where("doc_id % 4 = 0"), languages).collect()}
    assert all(lang == f"l{doc // 100:02}" for doc, lang in right.items())
    assert {r.lang_pred for r in language_id.predict(odd, language_id.learn(docs.limit(0))).collect()} == {"und"}
