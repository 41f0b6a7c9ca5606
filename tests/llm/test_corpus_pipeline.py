"""The cleaning pipeline on a small corpus."""

import corpus_pipeline


def test_each_stage_acts_and_clean_documents_stay(spark, invent, tmp_path):
    clean = [" ".join(invent(90, i)) for i in range(12)]
    item = " ".join(invent(20, "item"))
    texts = clean + [clean[0] + " more", " ".join(invent(60, "x")) + " " + item, "12 34 " * 40,
                     "again and again " * 40, None]
    spark.createDataFrame([(i, t, "aa", "s", 1) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == list(range(12))
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in out)


def run(spark, folder, rows, labels=()):
    """Run the pipeline over made-up documents of (id, text, language)."""
    spark.createDataFrame([(i, t, lang, "s", 1) for i, t, lang in rows],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "one two")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_rows_are_rejected_and_not_ids(spark, invent, tmp_path):
    good = [" ".join(invent(90, i)) for i in range(6)]
    rows = [(7, good[0], "aa"), (7, good[0], "aa"),    # repeated rows: one stays
            (None, good[1], "aa"), (None, good[2], "aa"), (None, good[1] + " more", "aa"),
            (8, good[3], "aa"), (8, "junk " * 90, "aa"), (None, "bad " * 90, None), (9, good[4], None), (10, None, "aa")]
    out = run(spark, tmp_path, rows)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in out) == [(False, 7), (False, 8), (False, 9), (True, 0), (True, 0)]


def test_a_corpus_without_languages_is_kept(spark, invent, tmp_path):
    assert len(run(spark, tmp_path, [(i, " ".join(invent(90, i)), None) for i in range(5)])) == 5


def test_an_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, []) == []


def test_tokens_need_one_python_worker_at_a_time(spark, invent):
    docs = spark.createDataFrame([(1, " ".join(invent(30, "t")), "aa", "s")],
                                 "doc_id long, text string, lang string, source string")
    made = corpus_pipeline.tokens(spark, docs, "")
    assert made._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1
    assert made.first().n_tokens > 0
