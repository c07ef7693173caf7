"""The whole pipeline over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert before * 0.7 < docs.count() <= before
    assert docs.where(F.col("text").rlike("@mail[0-9]*[.]example")).count() == 0
    pieces = corpus_pipeline.packed(spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_near_copies_with_repeated_and_missing_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (2, text), (2, text), (None, text), (3, None), (4, "another short text"), (4, "another short text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "4", "4", "None"]
    assert corpus_pipeline.without_near_copies(spark, docs.limit(0), "").collect() == []
