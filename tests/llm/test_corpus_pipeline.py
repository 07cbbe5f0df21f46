"""The corpus pipeline from start to end, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(3000)]
    text = lambda extra=(): " ".join(rng.sample([*rng.sample(words, 90), *extra], 90 + len(extra)))
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, text(["zzkrot", "vuxxil"] * 6 if toxic else []), "en", "a"))  # made-up insults
        labels.append((i, int(toxic), 1))
    secret = text() + " password=made-up-0123"
    rows += [(500, rows[1][1] + " end", "en", "b"), (501, "too short", "en", "a"), (502, None, None, None), (503, "", "en", "a")]
    rows += [(504, secret, "en", "a")] * 2 + [(505, text(), "en", "a"), (505, text(), "en", "a"), (None, text(), None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    folder = f"{scratch_dir}/pipeline"
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")

    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        kept = kept.checkpoint()
        seen[name] = sorted((r.doc_id for r in kept.collect()), key=str)
    ordinary = [i for i in range(400) if i % 4]
    assert seen["toxicity"] == sorted([*ordinary, *range(500, 505), 504, 505, 505, None], key=str)
    assert seen["quality rules"] == sorted([*ordinary, 500, 504, 504, 505, 505, None], key=str)
    assert seen["near duplicates"] == seen["secrets"] == sorted([*ordinary, 504, 505, 505, None], key=str)
    masked = next(r for r in kept.collect() if r.doc_id == 504)
    assert masked.text == secret.replace("password=made-up-0123", "[secret]") and masked.n_chars == len(masked.text)

    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert len(packed) == len(seen["secrets"]) and packed.groupby("sequence_id")["length"].sum().max() <= 2048
