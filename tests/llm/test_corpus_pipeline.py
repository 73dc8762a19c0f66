import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, odd_texts, sentence


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    rng = random.Random(16)
    clean = [sentence(rng, rng.randint(30, 200)) for _ in range(60)]
    copy = clean[0].replace(clean[0].split()[20], "changed", 1) if len(clean[0].split()) > 100 else clean[0]
    docs = documents(spark, clean + [copy, "12 34 !!"] + odd_texts())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        seen[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert set(range(60)) <= seen["language_id"] and 61 not in seen["language_id"]
    assert set(range(60)) <= seen["near_duplicates"] and 60 not in seen["near_duplicates"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("offset + length > 2048").count() == 0 and packed.count() > 0


def test_documents_without_any_known_language_are_kept(spark, tmp_path):
    docs = documents(spark, ["some words", "12 34 !!", None, "é"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(0, None), (3, None)}
