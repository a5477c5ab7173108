"""The stages from raw documents to training sequences, one after another."""

import random

import corpus_pipeline


def test_stages_drop_toxic_and_repeated_documents_and_mask_the_rest(spark, tmp_path):
    pick = random.Random(2)
    words = ["".join(pick.choices("klmnoprst", k=5)) for _ in range(400)]
    # Made-up texts: every fifth holds an invented insult, and some copy an earlier clean one.
    texts = [" ".join(pick.choices(words, k=60) + ["nastyword"] * 3 * (i % 5 == 0)) for i in range(200)]
    texts += [texts[1], texts[2], texts[2], "Write to jane@example.org today", "", None]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    found = {row["doc_id"]: row["text"] for row in kept.collect()}
    clean = {i for i in range(200) if i % 5}
    assert clean <= found.keys() | {200, 201, 202}
    assert not found.keys() & set(range(0, 200, 5))
    assert len(found.keys() & {1, 200}) == len(found.keys() & {2, 201, 202}) == 1
    assert "jane@example.org" not in found[203]

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == found.keys()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
