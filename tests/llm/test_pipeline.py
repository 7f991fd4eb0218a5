"""All stages of the corpus pipeline in a row, on made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, level string, mark long"


def test_every_stage_works_on_what_the_one_before_kept(spark, scratch):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    question = prose(20)
    texts = {i: prose(rng.randint(80, 200)) for i in range(40)}
    texts[100] = texts[5]  # a copy
    texts[101] = f"{prose(60)} {question} {prose(60)}"  # holds a benchmark item
    texts[102] = f"{prose(90)} password = hunter2hunter2"  # a made-up credential
    texts |= {103: None, 104: "", 105: "too short", 106: "again and again " * 60}
    rows = [(i, t, ["en", None][i % 2], "web", len(t or ""), "x", None) for i, t in texts.items()]
    rows += [rows[7], (None, texts[8], None, None, None, None, 3)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).checkpoint()
        kept.append(docs)
    assert all(d.schema == spark.read.parquet(f"{scratch}/documents.parquet").schema for d in kept[:-1])
    ids = [sorted((r.doc_id for r in d.select("doc_id").collect()), key=repr) for d in kept]
    whole = [*range(40), 7, None]
    assert ids[0] == sorted([*whole, 100, 101, 102], key=repr)
    assert ids[1] == sorted([*whole, 101, 102], key=repr)
    assert ids[2] == ids[3] == sorted([*whole, 102], key=repr)
    (masked,) = kept[3].filter("doc_id = 102").collect()
    assert masked.text.endswith(" [secret]") and masked.n_chars == len(masked.text)
    assert {r.doc_id for r in kept[4].collect()} == set(whole) | {102}
    assert corpus_pipeline.run(spark, scratch).count() == kept[4].count()


def test_no_documents_give_no_sequences(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
