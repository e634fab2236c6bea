import random

import corpus_pipeline


def test_stages_drop_what_they_reject_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("aeioubdgklmnprst") for _ in range(5)) for _ in range(n))
    item = text(30)
    docs = [(i, text(60), "en", f"s{i % 2}", None, "x") for i in range(300)]
    docs += [(300 + i, text(30) + " zorgle " + text(30), "en", "s0", 5, "x") for i in range(60)]  # "zorgle" stands for an insult
    docs += [(400, docs[3][1], "en", "s1", 5, "x"), (401, text(20) + " " + item + " " + text(20), "en", "s1", 5, "x")]
    docs += [(5, *docs[5][1:]), (None, text(50), None, None, None, None), (402, None, "en", "s0", 5, "x")]
    # Another text under an id in use, and a rejected document without one.
    docs += [(7, text(60), "en", "s1", 5, "x"), (None, text(30) + " zorgle " + text(30), "en", "s0", 5, "x")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy string"
    folder = str(tmp_path)
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(300 <= i < 360)) for i in range(360)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        result = stage(spark, table, folder)
        assert result.columns == table.columns
        result.write.parquet(f"{folder}/stage-{number}")
        table = spark.read.parquet(f"{folder}/stage-{number}")
        kept.append(sorted(-1 if r.doc_id is None else r.doc_id for r in table.select("doc_id").collect()))
    clean = sorted([-1, *range(300), 7])
    assert kept[0] == sorted([*clean, 5, 400, 401, 402]) and kept[1] == [*clean, 401, 402] and kept[2] == [*clean, 402]
    mixed = corpus_pipeline.mix(spark, table, folder)
    assert mixed.columns == table.columns and mixed.count() > 200
    assert corpus_pipeline.write_tokens(spark, mixed, folder).count() == mixed.count()
    files = corpus_pipeline.run(spark, folder)
    assert files.count() > 200 and {"doc_id", "start", "n_tokens"} <= set(files.columns)


def test_empty_tables_pass_through(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
