"""The whole pipeline on a few made-up documents, odd rows among them."""

import random

import corpus_pipeline

WORDS = ["the", "cat", "and", "dog", "house", "bird", "green", "tree", "river", "stone", "walks", "sings", "in", "with", "under", "over"]


def test_pipeline_from_documents_to_tokens(spark, odd, scratch_dir):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(30)]
    rows = [(100 + i, t, "en", "ab"[i % 2], len(t), "x") for i, t in enumerate(texts + texts[:5])] + [(200, "Write to me@site.org " + texts[0][:200], "en", "a", 220, "x")]
    odd.unionByName(spark.createDataFrame(rows, odd.schema)).write.parquet(f"{scratch_dir}/documents.parquet")
    tokens = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r.doc_id for r in tokens}
    assert kept and not kept & {1, 2, 3} and not kept & set(range(130, 135))
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in tokens)


def test_pipeline_of_no_documents(spark, empty, scratch_dir):
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
