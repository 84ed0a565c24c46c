"""The whole corpus pipeline over a small made-up corpus."""

import random

import corpus_pipeline


def test_bad_documents_go_and_clean_ones_stay(spark, tmp_path):
    rnd = random.Random(3)
    words = [f"word{i}" for i in range(3000)]
    text = lambda: " ".join(rnd.choices(words, k=60))
    # Invented texts: "gronk" stands for an insult.
    docs = [(i, text() + (" you gronk" if i % 6 == 0 else ""), "en", "web") for i in range(300)]
    item = text()
    docs += [(1000, docs[1][1], "en", "web"), (1001, f"start {item} end", "en", "web"), (1002, None, None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.where("doc_id < 300").selectExpr("doc_id", "1 as quality", "int(doc_id % 6 = 0) as toxic").write.parquet(f"{tmp_path}/labels.parquet")

    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    assert {r["doc_id"] for r in docs.collect()} == {i for i in range(300) if i % 6} | {1002}

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*columns, "shard"]
    assert {r["doc_id"] for r in out.collect()} <= {i for i in range(300) if i % 6} | {1002}
