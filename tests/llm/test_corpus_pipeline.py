import corpus_pipeline


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd).collect()
    assert 0.5 * docs.count() < len(result) < docs.count()
    assert all(r.n_tokens == len(r.ids) / 4 for r in result)
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "identify languages"


def test_columns_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id < 30")
    for some in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, some, odd)
            assert result.schema.simpleString() == docs.schema.simpleString()
            assert result.count() <= some.count()
