"""The corpus pipeline on a small corpus built here."""

import random

import corpus_pipeline


def test_every_stage_drops_what_it_should(spark, tmp_path):
    draw = random.Random(8)  # made-up texts; "grobbel" is the insult
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("san", "ter", "vol", "pin", "dun", "gar")]
    text = lambda n=40: " ".join(draw.choices(words, k=n))
    item = text(20)
    rows = [(i, text() + (" grobbel grobbel" if i % 4 == 0 else ""), "xx", f"s{i % 3}", None) for i in range(200)]
    long = text(300)
    rows += [(1000, long, "xx", "s0", 1), (1001, long + " more", "xx", "s1", 1), (1002, text() + " " + item + " " + text(), None, "s2", 1), (1003, "123 !", "xx", "s0", 1), (1004, None, None, None, None)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(180)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {i for i in range(200) if i % 4}
    assert left[0] == clean | {1000, 1001, 1002, 1003, 1004}
    assert left[1] == clean | {1000, 1001, 1002}
    assert left[2] == clean | {1000, 1002}
    assert left[3] == clean | {1000}
    assert left[4] <= left[3] and {"doc_id", "text", "taken"} <= set(docs.columns)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == left[4]
