from random import Random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_of_copies_stays(spark):
    text = {c: " ".join(f"{c}{i}" for i in range(200)) for c in "abcd"}
    docs = documents(spark, [(1, text["a"]), (1, text["a"]), (2, text["a"]), (None, text["a"]), (None, text["b"]), (None, text["b"]), (2, text["c"]), (3, text["d"])])
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("a", 1), ("b", None), ("c", 2), ("d", 3)]


def test_leaks_go_whatever_their_id(spark, scratch):
    item, clean = " ".join(f"item{i}" for i in range(30)), " ".join(f"clean{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(None, f"so {item} so"), (None, clean), (7, item), (7, clean), (8, clean)])
    kept = corpus_pipeline.drop_leaks(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, clean), (7, clean), (8, clean)]


def land(spark, folder, docs, labels, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_on_odd_documents(spark, scratch):
    random = Random(5)
    prose = lambda n: " ".join(random.choice("abcdefgh") + str(random.randrange(400)) for _ in range(n))
    insult = lambda: f"{prose(20)} {' '.join(random.choices(['vileword', 'foulword', 'badword'], k=12))} {prose(20)}"  # stand-ins for toxic words
    clean, toxic = [(i, prose(60)) for i in range(200)], [(i, insult()) for i in range(200, 300)]
    item = prose(40)
    # The key is made up for the test.
    odd = [(300, insult()), (301, clean[0][1]), (302, f"{prose(30)} {item}"), (303, f"{prose(40)} password = Xy12Zw34Qr"), (304, None), (305, ""), (None, prose(50)), (306, prose(9000))]
    docs = documents(spark, [(i, t or "") for i, t in clean + toxic + odd]).withColumns({
        "text": F.when(F.col("doc_id") == 304, None).otherwise(F.col("text")), "row_key": F.lit("mine"), "masked": F.col("doc_id"), "component_id": F.lit(1)})
    land(spark, scratch, docs, [(i, 1, int(i >= 200)) for i, _ in clean + toxic], [(1, item), (2, None)])

    stages, kept = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for name in list(stages)[:-1]:
        kept = stages[name](spark, kept, scratch).checkpoint()
        assert kept.columns == docs.columns and kept.where("row_key != 'mine' OR masked != doc_id").isEmpty()
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    good = {i for i, _ in clean} | {None}
    assert left == [good | {301, 302, 303, 304, 305, 306}, good | {302, 303, 304, 306}, good | {303, 304, 306}, good | {303, 304, 306}]
    texts = {r.doc_id: r for r in kept.collect()}
    assert "Xy12Zw34Qr" not in texts[303].text and texts[303].n_chars == len(texts[303].text)
    assert texts[1].text == clean[1][1] and texts[304].text is None

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == left[-1]
    assert max(r.offset + r.length for r in packed) <= 2048 and len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


def test_no_documents(spark, scratch):
    land(spark, scratch, documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
