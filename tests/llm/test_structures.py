import random

from gridseries.llm import conversations, merkle, urls
from tests.llm import plain


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    for _ in range(400):
        turns = "".join(rng.choice("suauaSUAX-") for _ in range(rng.randrange(8)))
        rows = tuple((roles.get(c.lower(), "user"), "text", "blank" if c == "-" else "truncated" if c.isupper() else None) for c in turns)
        assert conversations.cheapest_repair(turns) == plain.cheapest_edits(rows)[:2], turns


def test_damaged_conversations(spark):
    """Chat turns with deliberate damage, made up for the test."""
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.\u2028"), (4, "user", "Hi!"), (5, "assistant", "Bye.\n")],
        2: [(0, "user", "One?"), (1, "user", "Two?"), (1, "user", "Two?"), (2, "assistant", "Both. ")],
        3: [(None, None, "Who?"), (None, "user", None), (7, "", "Me."), (9, "assistant", "No end")],
        4: [(0, "assistant", "Alone.")],
        5: [(0, "user", "a\x85"), (1, "assistant", "\x1c"), (2, "user", "c."), (3, "assistant", "d.")],
        None: [(k, ("user", "assistant")[k % 2], f"{k} é😀" + "." * (k % 7 > 0)) for k in range(12)],
        7: [(0, "user", "long " * 50_000 + "."), (1, "assistant", "x.")],
    }
    rows = spark.createDataFrame([(c, *r, "x") for c, turns in talks.items() for r in turns], "conv_id long, turn long, role string, text string, cost string")
    more = spark.createDataFrame([(1,), (6,)], "conv_id long")
    expected = {c: plain.repaired(r) for c, r in (talks | {6: []}).items()}
    found = conversations.repair_conversations(rows, rows.select("conv_id").union(more)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
    assert conversations.repair_conversations(rows.limit(0)).collect() == []


def test_manifest_and_proofs(spark):
    rows = [(g, k, f"text {k}") for g, n in ((None, 20), ("a", 300), ("é", 1), ("", 17), ("b", 16)) for k in range(n)] + [("b", 3, "text 3"), ("b", 3, None), ("b", None, "no id")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "source string, doc_id long, text string, root string")
    leaves = table.withColumn("leaf", merkle.row_hash("doc_id", "text"))
    proven = merkle.manifest(leaves, "source", "doc_id")
    found = proven.withColumn("folded", merkle.folded_root("leaf", "proof")).collect()
    expected = plain.merkle_proofs([(g, k, plain.row_digest(k, t)) for g, k, t in rows])
    key = lambda x: repr(x[:3]) + repr(x[5])
    assert sorted(((r["source"], r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(x) for x in r["proof"]]) for r in found), key=key) == sorted(expected, key=key)
    assert {r["folded"] for r in found} == {expected[0][4]}
    assert merkle.manifest(leaves.limit(0), "source", "doc_id").collect() == []
    alone = merkle.manifest(leaves.where("source = 'é'"), "source", "doc_id").collect()[0]
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == []


def test_url_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    expected = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?q=porn": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://planet/a": ("planet", "/a", None, "allow"),
        "http://a.net?x": ("a.net", "", None, "allow"),
        "x://É.org/fr/://#": ("É.org", "/fr/://", "org/fr/", "allow"),
        "http://a.com/Free%20Casino": ("a.com", "/Free%20Casino", None, "block"),
        "http://a.com/free/free": ("a.com", "/free/free", None, "allow"),
        "http://a.com/freedom-casinos": ("a.com", "/freedom-casinos", None, "allow"),
        "http://a.com/pornography": ("a.com", "/pornography", None, "block"),
        "http://a.com/newxxx": ("a.com", "/newxxx", None, "allow"),
        "http://a.com/" + "b" * 100_000 + "/nsfw": ("a.com", "/" + "b" * 100_000 + "/nsfw", None, "block"),
    }
    pages = spark.createDataFrame([(u,) for u in [*expected, None]], "url string")
    found = pages.select("url", urls.judge_url("url", rules).alias("x")).select("url", "x.*").collect()
    assert len(found) == len(expected) + 1
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected[r["url"]]
    assert pages.limit(0).select(urls.judge_url("url", rules)).collect() == []
