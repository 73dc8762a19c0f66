import random

from pyspark.sql import functions as F

from spokewise.llm.language_id import identify_languages, train_language_model
from tests.llm.samples import DOCUMENT_SCHEMA, documents, odd_texts, sentence


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdefgh", "bb": "efghijklm", "cc": "nopqrséü"}
    rows = [(i, sentence(rng, 12, letters[lang]), lang, None, None) for i, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    model = train_language_model(docs.where("doc_id < 120"))
    got = identify_languages(docs.where("doc_id >= 120").withColumn("lang_pred", F.lit("old")), model)
    assert got.where("lang_pred = lang").count() >= 58
    assert got.where("lang_score between 0 and 1").count() == 60


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, odd_texts())
    got = {r.doc_id: r for r in identify_languages(docs, train_language_model(docs)).collect()}
    lettered = [bool(text) and any(c.isalpha() for c in text) for text in odd_texts()]
    assert [got[i].lang_pred for i in range(len(lettered))] == ["en" if x else "und" for x in lettered]
    assert all(got[i].lang_score == 0 for i, x in enumerate(lettered) if not x)


def test_without_labels_nothing_is_known(spark):
    docs = documents(spark, ["some words"]).withColumn("lang", F.lit(None).cast("string"))
    assert identify_languages(docs, train_language_model(docs)).first().lang_pred == "und"


def test_filtering_by_language_predicts_once(spark, capsys):
    docs = documents(spark, ["some words"])
    found = identify_languages(docs, train_language_model(docs)).where("lang_pred <> 'und'")
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
