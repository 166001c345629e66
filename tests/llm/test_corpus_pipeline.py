from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_end_in_tokens(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), after.schema)
        assert name == "source_mix" or 0 < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and tokens.count() > 50


def test_stages_take_odd_rows_and_clashing_columns(spark, small_dir):
    names = ["quality_score", "kept_digest", "leak_digest", "times", "digest", "copy"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(40)
    odd = spark.createDataFrame([(1, None, None, None, None), (None, "", "en", "src1", 0), (7, "again and again", "en", None, 15),
                                 (7, "again and again", "en", None, 15)], docs.schema)
    docs = docs.unionByName(odd).select("*", *(F.lit(i).alias(n) for i, n in enumerate(names)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns and after.count() > 0, name
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name
