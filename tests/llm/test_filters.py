"""URL rules, quality rules, quality scores and chats against plain Python versions."""

import re
from collections import Counter

import numpy as np

from fleetscope.llm import chats, quality_model, quality_outliers, url_rules

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "a.example.org", "/en/"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("block", "host.net", "")]


def verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_rules(spark):
    hosts = ["example.org", "A.Example.ORG", "b.a.example.org", "notexample.org", "org", "x.com", "com", "host.net", "xhost.net", "", "é.com", "."]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/es/", "/es", "/en/12?x=/es/", "/en/2#a", "/fr/a b", "/de/\n1", "?q", "/de/é")]
    urls += [None, "", "nothing", "a://b://c/d", "://", *urls[:5]]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'old' AS verdict", "1 AS rule")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(rows, rules, groups=5).collect()}
    assert got == {i: verdict(u) for i, u in enumerate(urls)}
    assert url_rules.judge(rows.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge(rows, rules.limit(0), "block").collect()} == {"block"}


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_text_counts(spark):
    texts = [None, "", " \n\t ", "a", "a b c a b c", "x " * 9, "x\ny\nx\n x\n\n", "a b c d a b c b c d\x0b#|é\x85 b\u00a0c d", "|&<>", "1 2 3 1 2 3 4 2 3 4"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in quality_outliers.text_counts(rows).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_unusual_texts_are_rejected_and_usual_ones_kept(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeinorst"), rng.integers(2, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.integers(60, 300))), None if i % 2 else "en", "a") for i in range(400)]
    rows += [(1000 + i, " ".join(word() + "###" for _ in range(100)), "en", "a") for i in range(20)]
    rows += [(2000, None, "en", "a"), (2001, "few words", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_outliers.judge(docs).where("kept").collect()}
    assert kept == set(range(400))
    assert quality_outliers.judge(docs.limit(0)).count() == 0


def test_each_row_is_judged_once(spark):
    """Repeated rows, rows without an id, and groups of a single document."""
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("aeinorst"), rng.integers(2, 9)))
    text = lambda end="": " ".join(word() + end for _ in range(rng.integers(60, 200)))
    rows = [(i, text(), "en", f"source {i % 150}") for i in range(300)]
    odd = [(7, text("###"), "en", "source 7")] * 2 + [(None, text("###"), "en", None), (None, text("###"), "en", "its own")]
    alone = [(1000 + i, text("###" * i), f"language {i}", "a") for i in range(3)]
    docs = spark.createDataFrame(rows + [rows[3]] + odd + alone, "doc_id long, text string, lang string, source string")
    judged = quality_outliers.judge(docs.selectExpr("*", "1 AS kept", "2 AS _a", "3 AS n_words"))
    got = Counter((r["doc_id"], r["kept"]) for r in judged.collect())
    assert got == Counter([(r[0], True) for r in rows + [rows[3]] + alone] + [(r[0], False) for r in odd])


def test_texts_without_words_are_judged_in_any_plan(spark):
    rng = np.random.default_rng(6)
    text = lambda: " ".join("".join(rng.choice(list("aeinorst"), rng.integers(2, 9))) for _ in range(80))
    rows = [(i, text(), "en", "a") for i in range(50)] + [(100, None, "en", "a"), (101, "", "en", "a"), (102, " \n\t", "en", "b")]
    judged = quality_outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    # Filters and sorts make Spark work out every column, also for rows that the fixed rules reject.
    assert [tuple(r) for r in judged.where("n_words = 0").orderBy("doc_id").collect()] == [
        (i, 0, 0, 0, 0, 0, True, False) for i in (100, 101, 102)]
    assert judged.orderBy("n_words", "kept").where("kept").count() == 50


def test_repeated_words_alone_make_a_text_unusual(spark):
    rng = np.random.default_rng(3)
    words = lambda n: ["".join(rng.choice(list("aeinorst"), rng.integers(2, 9))) for _ in range(n)]
    rows = [(i, " ".join(words(rng.integers(60, 300))), "en", "a") for i in range(200)]
    for i in range(5):
        again = words(45)
        rows.append((1000 + i, " ".join(words(60) + again + words(60) + again), "en", "a"))
    judged = quality_outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.where("base_failed").count() == 0
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(200))


def test_quality_network(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("aeinorst"), rng.integers(2, 9)))
    good = lambda: " ".join(word() for _ in range(rng.integers(5, 400)))
    bad = [lambda: " ".join(word() + "$$" for _ in range(rng.integers(5, 400))), lambda: " ".join([word()] * int(rng.integers(20, 200)))]
    rows = [(i, good() if i % 2 else bad[i // 2 % 2](), i % 2) for i in range(600)] + [(1000, None, None), (1001, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_model.train(docs.drop("quality"), docs.select("doc_id", "quality"))
    scored = docs.select("doc_id", "quality", quality_model.held_out("doc_id").alias("out"), quality_model.score("text", network).alias("s")).collect()
    tested = [r for r in scored if r["out"] and r["doc_id"] < 1000]
    assert np.mean([(r["s"] >= 0.7) == r["quality"] for r in tested]) > 0.9
    assert all(0 <= r["s"] <= 1 for r in scored)
    # A text's score does not depend on its neighbours.
    texts = [(r[1] or "").encode() for r in rows[:50]] + [b"a", b""]
    assert np.allclose(network.scores(texts), [network.scores([t])[0] for t in texts])


def test_no_labels_give_an_even_score(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    network = quality_model.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_model.score("text", network)).first()[0] == 0.5


def test_chats_keep_the_longest_state(spark):
    # Made-up turns.
    chat = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi", "what"], 6: [None], 7: ["hello", "hi"]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", x) for c, turns in chat.items() for t, x in enumerate(turns)]
    rows += [rows[3], (8, None, None, "x"), (8, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chats.format_chats(table).collect()}
    assert set(got) == {3, 5, 6, 7, 8}
    assert (got[3]["n_turns"], got[3]["n_equal"]) == (3, 2)
    assert got[3]["text"] == "".join(chats.TEMPLATE % x for x in (("user", "hi"), ("assistant", "hello"), ("user", "bye")))
    assert got[8]["n_turns"] == 2
    assert chats.format_chats(table.limit(0)).count() == 0


def test_chats_without_an_id_are_kept(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (2, 0, "user", "what")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["text"]) for r in chats.format_chats(table).collect()}
    assert got == {None: (2, chats.TEMPLATE % ("user", "hi") + chats.TEMPLATE % ("assistant", "hello")), 2: (1, chats.TEMPLATE % ("user", "what"))}
    equal = spark.createDataFrame([(None, 0, "user", "hi"), (1, 0, "user", "hi")], table.schema)
    assert [(r["conv_id"], r["n_equal"]) for r in chats.format_chats(equal).collect()] == [(1, 2)]


def test_long_chats_go_on_in_parts(spark):
    table = spark.range(450).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "CAST(id AS string) AS text")
    parts = {r["part"]: r["text"] for r in chats.format_chats(table).collect()}
    assert "".join(parts[k] for k in range(3)) == "".join(chats.TEMPLATE % ("user", i) for i in range(450))
