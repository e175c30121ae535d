"""The whole corpus pipeline over a small copy of the tables, with odd rows made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, sf001, tmp_path):
    given = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("_id", F.lit("x"))
    good = " ".join(f"Walkers met near bridge {i} and talked about the weather of that long spring." for i in range(40))
    odd = [(-1, good), (-2, good), (-3, good + " End."), (None, good), (-4, None), (-5, "")]
    added = spark.createDataFrame(odd, "doc_id bigint, text string").withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    documents = given.unionByName(added, allowMissingColumns=True)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == documents.columns, name
        kept.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and sum(i is None or i in (-1, -2, -3) for i in ids) <= 1
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert sum(labels.get(i) == 0 for i in ids) <= 0.05 * len(ids)
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(map(str, ids)) == sorted(str(r["doc_id"]) for r in mix)
