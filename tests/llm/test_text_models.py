import random

import numpy as np
from pyspark.sql import functions as F

from gridseries.llm.decontamination import SHORT_WORDS, benchmark_overlaps, item_overlap, masked_windows
from gridseries.llm.language import identify_languages, train_languages
from gridseries.llm.toxicity import score_toxicity, train_toxicity

DOCS = "doc_id long, text string, lang string, score string"
#: Syllables of two languages invented for the test.
SYLLABLES = {"aa": "ka to mi ru sen", "bb": "blo fre sti gra wum"}


def made_up_text(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(k, made_up_text(rng, "ab"[k % 2] * 2), "ab"[k % 2] * 2, "x") for k in range(200)]
    odd = [(900, None, "aa", "x"), (901, "", None, "x"), (902, "12 34", "aa", "x"), (903, "ka to mi " * 40_000, None, "x")]
    docs = spark.createDataFrame(rows + odd, DOCS)
    found = {r["doc_id"]: r for r in identify_languages(docs, train_languages(docs.where("doc_id % 4 > 1"))).collect()}
    assert sum(found[k]["lang_pred"] == lang for k, _, lang, _ in rows if k % 4 < 2) >= 98
    assert [found[k]["lang_pred"] for k in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert identify_languages(docs, train_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark):
    """``zub`` is an insult invented for the test, with endings."""
    rng = random.Random(2)
    rows = []
    for k in range(600):
        words = made_up_text(rng, "aa").split()
        if k % 5 == 0:
            words[3] = f"zubrak{rng.choice('abcdef')}"
        rows.append((k, " ".join(words), None, "x"))
    docs = spark.createDataFrame(rows + [(900, None, None, "x"), (901, "", None, "x")], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = train_toxicity(docs, labels, F.col("doc_id") < 400)
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs.select("doc_id", "text"), model).collect()}
    assert all((found[k] >= 0.5) == (k % 5 == 0) for k in range(400, 600))
    assert found[900] == found[901] < 0.5
    bare = train_toxicity(docs, labels.limit(0))
    assert score_toxicity(spark.createDataFrame([(1, "You idiot!")], "doc_id long, text string"), bare).first()["score"] > 0.5


def test_benchmark_items_with_replaced_words(spark):
    rng = random.Random(3)
    words = lambda n: [f"t{rng.randrange(10**6)}" for _ in range(n)]
    items = [words(n) for n in (40, 25, 9, 5, 60)]
    changed = [w if k % 6 else "other" for k, w in enumerate(items[1])]
    docs = [(0, [*words(30), *items[0], *words(5)]), (1, [*words(3), *changed]), (2, items[2]), (3, items[3]), (4, words(200)), (5, [*words(9), *items[4][20:45]]), (6, [*words(50), *items[4][:7]])]
    rows = [(k, " ".join(x).upper() + ".") for k, x in docs] + [(7, None), (8, ""), (0, " ".join(docs[0][1]))]
    benchmark = [(k, " ".join(x)) for k, x in enumerate(items)] + [(9, " ".join(items[0])), (None, "x"), (10, None), (11, "")]
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (5, 4)}
    assert next(r["start_word"] for r in found if r["doc_id"] == 0) == 30
    empty = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), empty).count() == 0


def test_short_items_with_words_replaced_near_their_ends(spark):
    item = lambda name, n, *replaced: " ".join("other" if k in replaced else f"{name}{k}" for k in range(1, n + 1))
    benchmark = [(1, item("a", 15)), (2, item("b", 20)), (3, item("c", 20))]
    docs = [(1, f"before {item('a', 15, 4)} after"), (2, item("b", 20, 4, 17)), (3, " ".join(item("c", 20).split()[:12]))]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1, 15, 14, 15, 17), (2, 2, 0, 20, 18, 20, 20)}


def test_items_in_scripts_without_spaces_and_of_few_words(spark):
    benchmark = {1: "水在标准大气压下的沸点是多少摄氏度?", 2: "日本で一番高い山の名前は何ですか。", 3: "เมืองหลวงของประเทศไทยคืออะไร", 4: "Who wrote Faust?", 5: "Größe: «zwölf» Äpfel", 6: "?!"}
    docs = {1: f"问题:{benchmark[1]}答案是一百。", 2: f"「{benchmark[2]}」富士山", 3: f"ถาม{benchmark[3]} กรุงเทพ", 4: "So, who wrote “Faust”, then?", 5: "GRÖSSE, größe zwölf äpfel", 6: "水在夏天很温暖。 Faust wrote who?!"}
    found = benchmark_overlaps(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(benchmark.items()), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(1, 6)}
    assert all(r["n_equal"] == r["item_words"] for r in found)


def test_items_with_replaced_words_are_found():
    """Random numbers stand for words; a fifth of each item's words are replaced."""
    rng = np.random.default_rng(3)
    for n in (12, 15, 20, 25, 40):
        found = 0
        for _ in range(200):
            item, doc = (rng.integers(1, 2**62, k).astype(np.uint64) for k in (n, 60))
            doc[10 : 10 + n] = item
            doc[10 + rng.choice(n, n // 5, replace=False)] = 0
            (at, hashes), (places, seen) = masked_windows(item, short=n <= SHORT_WORDS), masked_windows(doc)
            shifts = {int(j) - int(i) for j, x in zip(places, seen, strict=True) for i in at[hashes == x]}
            found += any(item_overlap(doc, item, shift) for shift in shifts)
        assert found >= 0.93 * 200, n
