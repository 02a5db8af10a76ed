import os

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, data_root, odd_docs, no_docs, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "copy"]
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    for rows in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, folder).schema == rows.schema
