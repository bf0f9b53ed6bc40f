import corpus_pipeline


def test_a_short_line_with_one_other_word_goes(spark):
    texts = ["one two three four five six seven eight nine ten\nfirst end", "one two three four other six seven eight nine ten\nsecond end"]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in got] == [(texts[0], len(texts[0])), ("second end", 10)]
