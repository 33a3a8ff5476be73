"""The stages of the corpus pipeline on rows whose ids repeat or are null. All texts are made up."""

import random
from collections import Counter

import corpus_pipeline


def test_stages_keep_one_of_repeated_rows_and_rows_without_id(spark, tmp_path):
    pick = random.Random(5)
    a, b, c, d = (" ".join(f"w{pick.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, c), (None, c), (3, d), (2, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("x", "never seen words")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter([(1, a), (None, b), (None, c), (2, d)])
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).where("start = 0")
    assert Counter(r.doc_id for r in packed.collect()) == {1: 1, 2: 1, None: 2}
