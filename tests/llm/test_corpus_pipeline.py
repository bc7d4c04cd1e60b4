import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns, name
        assert docs.select("doc_id").distinct().count() == docs.count()
    assert before * 0.6 < docs.count() <= before


def test_the_whole_run_encodes_what_is_left(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert found.count() > 100 and found.where("not exact").count() == 0
