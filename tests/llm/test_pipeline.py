"""All stages of the corpus pipeline in a row, over a small corpus that is made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(8)
    words = ["the", "river", "of", "stone", "and", "light", "runs", "under", "old", "town", "while", "people", "sleep", "in", "quiet", "houses"]

    def prose(n):
        return " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(n))

    passage = prose(8)
    texts = [prose(rng.randint(3, 12)) for _ in range(300)]
    texts += [texts[5], texts[5] + " Town."]  # near copies of one text
    texts += [f"{prose(6)} {passage} {prose(6)}" for _ in range(5)]
    texts += ["#|#~ @@ " * 60, None, ""]
    rows = [(i, text, "en" if i % 9 else None, f"s{i % 3}", len(text or ""), i, i) for i, text in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars int, id int, kept int"  # the last two as in the stages
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        if name != "tokens":
            assert docs.columns == [part.split()[0] for part in names.split(", ")]
            assert all(r.id == r.kept == r.doc_id for r in docs.collect())
    assert set(range(len(rows))) - set(seen["quality"]) == {307}
    assert set(seen["quality"]) - set(seen["near_duplicates"]) == {300, 301}
    assert sum(passage in (text or "") for text in seen["near_duplicates"].values()) == 5
    assert sum(passage in (text or "") for text in seen["repeated_passages"].values()) == 1
    assert all(seen["tokens"][i] == (seen["repeated_passages"][i] or "") for i in seen["mixture"])
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(seen["mixture"])
