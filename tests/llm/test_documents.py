"""Near duplicates, benchmark leaks, personal data and page texts against plain Python versions."""

import random
import re
import time

import numpy as np

from fleetscope.llm import decontaminate, html_text, jaccard_join, private_data


def components(docs, percent, width):
    sets = {}
    for i, text in docs:
        words = (text or "").lower().split()
        runs = [tuple(words[k:k + width]) for k in range(len(words) - width + 1)]
        sets[i] = set(runs) if len(words) >= width else {tuple(words)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates(spark):
    rng = random.Random(1)
    docs = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one")]
    for _ in range(40):
        base = [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 9)) for _ in range(rng.choice([1, 5, 12, 16, 40, 90]))]
        for _ in range(rng.randint(1, 9)):
            words = list(base)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice("xyz")
            docs.append((len(docs), " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS set_id", "1 AS n_shingles").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(table, 80, 1).collect()}
    assert got == components(docs, 80, 1)
    assert jaccard_join.near_duplicates(table.limit(0)).count() == 0


def test_near_duplicates_in_large_families(spark):
    """Families of edited texts, some linked only through the plain one, some with none that is similar enough."""
    rng = random.Random(3)
    docs = []
    for family in range(3):
        base = [f"w{rng.randrange(400)}" for _ in range(60)]
        for most in [0] * (family > 0) + [5] * 120:
            words = list(base)
            for _ in range(rng.randint(min(1, most), most)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(200)}"
            docs.append((len(docs), " ".join(words[: rng.randint(56, 60)] if most else words)))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(table, 80, 3).collect()}
    assert got == components(docs, 80, 3)
    assert 20 < len({c for _, c in got.values()}) < 340


def test_alike_texts_are_not_all_compared(spark, monkeypatch):
    """Edits of one text that differ too much from each other, and a shorter text: only this one is compared with all others."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    docs = [(150, " ".join(base[:175]))]
    for i in range(150):
        words = list(base)
        for k in range(5):
            words[10 + 30 * k + rng.randrange(15)] = f"new{i}x{k}"
        docs.append((i, " ".join(words)))
    compared, similar_pairs = [], jaccard_join.similar_pairs

    def counted(docs, sets, pairs, *others):
        compared.append(pairs.count())
        return similar_pairs(docs, sets, pairs, *others)

    monkeypatch.setattr(jaccard_join, "similar_pairs", counted)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(table, 85, 4).collect()}
    assert got == components(docs, 85, 4)
    assert sum(compared) < 500, compared


def test_odd_bins_tell_the_least_difference():
    rng = np.random.default_rng(6)
    for size, other, both in ((1, 1, 0), (30, 33, 28), (500, 520, 450), (1000, 1300, 1000), (4000, 4200, 3700)):
        hashes = rng.integers(0, 2**64, size + other, dtype=np.uint64)
        x, y = hashes[:size], np.r_[hashes[:both], hashes[size: size + other - both]]
        differ = size + other - 2 * both
        found = jaccard_join.least_difference(jaccard_join.odd_bins(x), jaccard_join.odd_bins(y))
        assert 0.75 * differ - 2 <= found <= differ


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join(words[:97]), "some other words that nobody else has written"
    rows = [(5, text), (5, text), (6, near), (7, text), (7, other), (8, near), (9, None), (9, None), (10, None), (None, text), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS set_id", "2 AS _times").repartition(3)
    kept = sorted((tuple(r)[:2] for r in jaccard_join.keep_one(docs).collect()), key=str)
    assert kept == sorted([(5, text), (7, text), (7, other), (9, None), (10, None), (None, text), (11, "")], key=str)
    assert jaccard_join.keep_one(docs.limit(0)).count() == 0


def test_leaks_are_found_with_edits_and_nothing_else(spark):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n))
    items = [(i, text(30)) for i in range(20)] + [(50, None), (51, "short"), (52, "")]
    item = items[3][1]
    docs = [(i, text(200)) for i in range(30)] + [
        (100, text(50) + " " + item.upper().replace(" ", "\n ") + " " + text(50)), (101, text(9) + " " + item[:60] + "#" + item[62:] + "x"),
        (102, item[:70]), (103, None), (104, ""), (100, item)]
    got = decontaminate.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = sorted(tuple(r) for r in got.collect())
    assert [r[:2] for r in found] == [(100, 3), (100, 3), (101, 3)]
    assert [r[2] for r in found[:2]] == [0, 0] and 0 < found[2][2] <= 2


def test_leaks_in_short_texts_beside_a_long_item():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("aeinorst ", k=n)).strip().replace("  ", " ")
    items = [(0, text(6000).encode()), *((i, text(80).encode()) for i in range(1, 40))]
    texts = [text(rng.randint(60, 120)).encode() for _ in range(400)]
    for i, item in items[1:]:
        texts[i * 10] = b"so " + item[:40] + b"#" + item[41:]
    found = sorted(found for index in decontaminate.indexes(items, 0.05) for found in index.search(texts))
    assert found == [(i * 10, i, 1) for i in range(1, 40)]


def test_short_items_and_missing_ids(spark):
    items = spark.createDataFrame([(1, "eleven byte"), (2, "twenty one bytes long"), (3, "word")], "item_id long, text string")
    rows = [(None, "so: Eleven  byte."), (2**60 + 1, "twenty one bites long"), (2**60 + 3, "a word of eleven bytes"), (None, "eleven bits"), (None, None),
            (5, "twenty-one bites long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {tuple(r) for r in decontaminate.leaks(docs, items).collect()} == {(None, 1, 0), (2**60 + 1, 2, 1), (2**60 + 3, 1, 0)}
    assert [tuple(r) for r in decontaminate.without_leaks(docs, items).collect()] == rows[3:]
    assert decontaminate.without_leaks(docs, items.limit(0)).count() == len(rows)
    assert decontaminate.leaks(docs.limit(0), items).count() == decontaminate.leaks(docs, items.limit(0)).count() == 0


def test_personal_data():
    # Made-up addresses and numbers.
    cases = {"mail jo.doe (at) mail [dot] example (dot) org now": ["jo.doe (at) mail [dot] example (dot) org"],
             "write jo at mail dot org please": ["jo at mail dot org"], "look at the dot on it": [], "": [],
             "jane at example dot pl, Jo AT mail dot example dot SE": ["jane at example dot pl", "Jo AT mail dot example dot SE"],
             "ask jo at example dot ru or al at example dot cloud": ["jo at example dot ru", "al at example dot cloud"],
             "look at the dot to see": [], "aim at this dot is all": [],
             "call +1 two one two five five five oh one nine nine": ["+1 two one two five five five oh one nine nine"],
             "é jo@mail.example.com, 10.0.0.1 and 300.1.1.1": ["jo@mail.example.com", "10.0.0.1"],
             "4111 1111 1111 1111 or 4111 1111 1111 1112": ["4111 1111 1111 1111"]}
    for text, want in cases.items():
        assert [text[s:e] for _, s, e, _ in private_data.find(text)] == want, text
    assert private_data.masked("to jo@mail.example.com or +1 (212) 555-0199.") == "to <EMAIL> or <PHONE>."


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies.</div><article><h1>News &amp; more</h1><p>One <b>bold</b>\n word.<p>Two.</p>"
            "<form>Your name</form></article><section id=comments><p>First!</p></section><footer>&copy; us</footer></body></html>")
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p></p>",), ("plain text only",)], "html string")
    assert [r[0] for r in rows.select(html_text.extract("html")).collect()] == ["News & more\nOne bold word.\nTwo.", "", "", "", "plain text only"]


def test_page_text_in_wrappers_named_after_boilerplate():
    line = "A sentence of the article that goes on for a while, so that it is as long as such sentences are."
    text, side = f"<p>{line}</p>" * 3, "<div class='sidebar'><p>Elsewhere on this site.</p></div>"
    comments = "<div id='comments'>" + "<article class='comment-body'><p>I have read all of this and do not agree.</p></article>" * 30 + "</div>"
    pages = [f"<div class='content-sidebar-wrap'><article>{text}</article>{side}</div>", f"<div class='layout has-sidebar'><main>{text}</main>{side}</div>",
             f"<div>My site</div><div class='layout has-sidebar'><div>{text}</div>{side}</div>", f"<div>{text}</div>{comments}",
             f"<article>{text}</article>{comments}"]
    for page in pages:
        assert html_text.main_text(page).removeprefix("My site\n") == "\n".join([line] * 3), page
    long = f"{line} {line}"
    amid = f"<article><p>{line}</p><div class='share-price'><p>{long}</p></div><p>{line}</p></article>{comments}"
    assert html_text.main_text(amid) == "\n".join([line, long, line])


def test_page_text_after_a_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>t</title><style>p {}</style><script>var a = '<p>no</p>';</script><link href=x>"
    for start in ("<body>", "", "</head>", "</head><body>"):
        assert html_text.main_text(f"{head}\n{start}<p>The text of the page.</p>") == "The text of the page."


def test_page_text_keeps_formulas_and_what_follows_unclosed_controls():
    formula = "<p>Let <math><mi>x</mi><annotation encoding='tex'>x</annotation></math> be a number.</p>"
    assert html_text.main_text(formula) == "Let x be a number."
    assert html_text.main_text("<p>One.</p><button>Go<p>Two.</p><select><option>a<p>Three.</p><button>Go</button>") == "One.\nTwo.\nThree."


def seconds(work, text):
    start = time.process_time()
    work(text)
    return time.process_time() - start


def test_time_grows_with_the_length_of_a_text():
    """100 KB of what patterns could read again and again take a few seconds at most."""
    for part in ("a dot ", "a at b dot ", "( ", " ", "1 ", "a.b@", "one two ", "+1"):
        assert seconds(private_data.find, "( at )" + part * (100_000 // len(part)) + "x dot") < 5, part
    for part in ("<div>", "<b>", "<p>word", "<script ", "<button>", "<a 'b ", "<", "x", "<p>Some text.</p><a href=x>go</a>"):
        assert seconds(html_text.main_text, "<" + part * (100_000 // len(part)) + "</x>" * 9999) < 5, part
