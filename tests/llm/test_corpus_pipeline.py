import corpus_pipeline

DOCS = "doc_id long, text string, n_chars long"


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def documents(spark, rows):
    return spark.createDataFrame([(k, t, len(t or "")) for k, t in rows], DOCS)


def kept(found):
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr)


def test_toxic_texts_go_whatever_their_id(spark, tmp_path):
    """Without labels, the model knows the listed insults alone."""
    table(spark, tmp_path, "labels", [], "doc_id long, toxic int")
    toxic, clean = "you stupid worthless idiot", "a walk along the river"
    docs = documents(spark, [(None, toxic), (None, clean), (1, toxic), (1, clean), (2, None)])
    assert kept(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) == sorted([(None, clean), (1, clean), (2, None)], key=repr)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    one, two, three = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    docs = documents(spark, [(None, one), (7, one), (7, one), (7, f"{two} more"), (8, two), (9, f"{three} more words"), (9, three), (None, "alone"), (3, None), (3, None)])
    found = kept(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    rest = [(None, "alone"), (3, None), (3, None), (7, one), (7, f"{two} more")]
    assert found in [sorted([*rest, (9, x)], key=repr) for x in (three, f"{three} more words")]


def test_benchmark_leaks_go_whatever_their_id(spark, tmp_path):
    item, clean = " ".join(f"item{k}" for k in range(20)), " ".join(f"clean{k}" for k in range(20))
    table(spark, tmp_path, "benchmark", [(1, item)], "item_id long, text string")
    docs = documents(spark, [(None, item), (None, clean), (1, f"so {item}"), (1, clean), (2, None)])
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted([(None, clean), (1, clean), (2, None)], key=repr)


def test_every_text_is_redacted_at_its_own_secrets(spark):
    """The credentials are made up for the test."""
    texts = {
        (None, "password=hunter22 is old"): "[SECRET] is old",
        (None, "a clean text without an id, long enough to be cut"): None,
        (None, "we keep the token: abcdef123 here"): "we keep the [SECRET] here",
        (1, "first secret=zyxwvut987"): "first [SECRET]",
        (1, "another clean text with the same id as the first"): None,
        (2, None): None,
    }
    docs = documents(spark, texts)
    found = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    clean = [(k, after or before) for (k, before), after in texts.items()]
    assert sorted(map(repr, ((r["doc_id"], r["text"], r["n_chars"]) for r in found))) == sorted(repr((k, t, len(t or ""))) for k, t in clean)


def test_extra_columns_of_any_name_survive(spark, tmp_path):
    """Columns that the stages use inside, filled with made-up values."""
    names = ["score", "own_text", "blob", "row_id", "row", "parts", "spans", "component_id", "a b"]
    table(spark, tmp_path, "labels", [], "doc_id long, toxic int")
    table(spark, tmp_path, "benchmark", [(1, "Yes."), (2, "a whole item")], "item_id long, text string")
    schema = DOCS + "".join(f", `{x}` string" for x in names)
    rows = [(1, "yes, this one stays", 19, *names), (2, "a whole item!", 13, *names), (None, None, 0, *names)]
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns, name
        left = [r for r in rows if r[0] != 2 or name != "benchmark decontamination"]
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(left, key=repr), name
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
