"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_documents_stay_where_no_language_is_known(spark):
    texts = ["a quiet river", "Ωμέγα", "漢字", "12 ?!", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()) == [0, 1, 2]


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = ("a quiet river of silver light", "morning bread by the garden window", "stone and paper letters on the road")
    rows = [(7, one), (7, one), (3, one), (None, one), (5, two), (5, two), (5, three), (None, "clouds over a long road home")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCS).repartition(3)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (5, two), (5, three), rows[-1]], key=str)
