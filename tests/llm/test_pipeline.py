import corpus_pipeline


def test_stages_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    done = corpus_pipeline.run(spark, small)
    assert done.columns == [*docs.columns, "token_ids"]
    kept = {r.doc_id for r in done.select("doc_id").collect()}
    assert 0.3 * docs.count() < len(kept) < docs.count()


def test_odd_rows(spark, tmp_path):
    """The credentials are made up."""
    rows = [(1, None), (1, None), (None, "a"), (2, ""), (3, "token=abcdefgh"), (4, "token=abcdefgh")]
    tables = {
        "documents": ([(*row, 0) for row in rows], "doc_id long, text string, n_chars long"),
        "labels": ([(1, 0)], "doc_id long, toxic long"),
        "benchmark": ([(1, "a b c d e")], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(found) == 3 and set(found) == {(1, None), (None, "a"), (3, "token=[secret]")}
