"""The corpus pipeline stage by stage."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == first.columns
        docs = spark.createDataFrame(after.collect(), first.schema)
        assert docs.join(first, "doc_id", "left_anti").count() == 0 and docs.count() > 0.5 * first.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_every_stage_takes_odd_and_no_rows(spark, root, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "'en' as lang", "source", "cast(null as long) as n_chars", "key", "score")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, rows, root).count() <= 2 * 600 * rows.count()


def test_near_copies_go_by_row(spark, root):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (1, "quite another text with an id that is taken"), (None, text + " more"), (2, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, root).collect()
    assert sorted(map(str, (row.text for row in left))) == sorted(["None", "None", rows[2][1], next(row.text for row in left if row.text and row.text.startswith(text))])
