import corpus_pipeline


def test_stages_feed_each_other(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    sequences = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert packed.select("doc_id").distinct().count() > 500
    assert all(r[1] <= 1024 for r in sequences)


def test_stages_take_any_columns_and_rows(spark, sf001):
    from pyspark.sql import functions as F

    few = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 60").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(900, None, None), (901, "", "en"), (None, "A few words.", "en"), (2, "Other words under a known id.", "en")], few.schema)
    docs = few.unionByName(odd).unionByName(few.where("doc_id < 5")).select(
        F.lit(7).alias("_text"), "doc_id", F.lit("x").alias("meta.source"), "text", F.lit(None).cast("int").alias("_doc"), "lang", F.lit(1.5).alias("row"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema.names == docs.columns and 0 < kept.count() <= docs.count(), name
        assert kept.select("_text", "`meta.source`", "_doc", "row").distinct().collect() == [(7, "x", None, 1.5)]
        assert stage(spark, docs.limit(0), sf001).count() == 0
