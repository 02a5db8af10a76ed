"""Texts are cut into words a block at a time, which bounds a worker's memory."""

from pyspark.sql import functions as F

from slabline.llm import ngram_scoring


def test_scores_do_not_depend_on_the_block_size(spark, monkeypatch):
    rows = [(i, " ".join(f"w{i * k % 7}" for k in range(20 + i))) for i in range(40)] + [(40, None), (41, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = lambda: [(r[0], r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
                      for r in ngram_scoring.score_texts(docs, F.col("doc_id") % 5 > 0).orderBy("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr(ngram_scoring, "TEXT_BYTES", 100)
    assert scores() == whole and len(whole) == 42
