"""All stages of the corpus pipeline, on documents made up for this test."""

import random

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n=80: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(n))
    key = "AKIA" + "Q7RZ2MXK4TPW9VNB"
    plain = [(i, text()) for i in range(600)]
    toxic = [(1000 + i, f"{text(30)} vileword slur {text(10)} slur vileword") for i in range(120)]
    copied, passage = text(), text(40)
    copies = [(2000 + i, copied + (f" end{i}" if i else "")) for i in range(6)]
    leaked = [(3000 + i, f"{text(20)} {passage} {text(20)}") for i in range(3)]
    secret = [(4000, f"{text()} {key} end"), (4001, None), (4002, "")]
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in plain + toxic + copies + leaked + secret]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 1000)) for i, _ in plain + toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {i for i, _ in plain} | {2000, 4000, 4001, 4002}
    assert all(r.lossless for r in found.values()) and found[4001].n_ids == 0
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near duplicates", "benchmark decontamination", "secrets", "piece ids"]
