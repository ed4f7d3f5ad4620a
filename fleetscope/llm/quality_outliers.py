"""Text quality rules from statistics that are unusual for a document's language and source.

Five counts describe a text.  Fixed rules reject very short and very repetitive texts.  For the rest, each language and
source has its own idea of what is usual: the mean and covariance of the part of its documents that lie closest together
(minimum covariance determinant).  The fewer documents a group has, the more it is judged by what is usual for its language.
Documents whose Mahalanobis distance from there is extreme are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import stage

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Share of a group's documents that its estimates rest on, and what makes their covariance that of a whole normal sample.
CORE, CONSISTENCY = 0.75, 1.61
#: The core is found again this many times.
STEPS = 3
#: Least deviation of each statistic: mean word length (log), symbols per 100 signs (log), repeated words (root of share).
#: Each is small enough for its statistic to reach LIMIT alone; half of the words at most are repeated after the fixed rules.
LEAST_DEVIATION = (0.12, 0.15, 0.07)
#: Squared distance beyond which a document is rejected; of a normal sample, far less than one in a million lies there.
LIMIT = 60.0
#: A group of n documents speaks for itself with a weight of (n / (n + BORROWED)) squared; its language gives the rest.  So a
#: few unusual documents never make each other usual.
BORROWED = 100
#: A language with so few documents counts as twice as varied as it looks.
FEW = 20
#: Groups whose estimates may be broadcast (about 150 bytes each); beyond that the join shuffles.
BROADCAST_GROUPS = 100_000
MEANS = tuple(f"m{i}" for i in range(3))
SPREADS = tuple((i, j) for i in range(3) for j in range(i, 3))


def text_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: words, their characters, symbols, repeated lines, and words in a three-word window that occurs again.
    NULL and empty texts have none of these."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = docs.select(F.col(key), *keep, body.alias("_text"), F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.col("_words")[i], F.col("_words")[i + 1], F.col("_words")[i + 2]))).otherwise(
        F.array().cast("array<bigint>"))
    counted = words.select(
        key, *keep, F.size("_words").cast("long").alias("n_words"), F.length(F.translate("_text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(windows, repeated_words).cast("long").alias("n_repeat_words"))
    return counted


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.transform(F.array(value), then)[0]


def repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once."""
    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, i: (w["code"] == F.get(ordered, i - 1)["code"]) | (w["code"] == F.get(ordered, i + 1)["code"]))
        # Windows that start one or two words apart share words.
        return _let(F.array_sort(F.transform(again, lambda w: w["at"])), lambda at: F.aggregate(
            at, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3), x - s["last"])).alias("n")), lambda s: s["n"]))

    ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("code"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(ordered, covered)).otherwise(0)


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The counts of ``text_counts`` with ``base_failed`` and ``kept``: one row for every row of ``docs``.

    Repeated rows and rows without an id are judged like all others.  Groups may have any size: they are only ever summed up.
    NULL is a language or source like any other.
    """
    rows = docs.select(F.col(key), F.col(text), *[F.xxhash64(F.col(c).cast("string")).alias(n) for c, n in zip(by, ("_a", "_b"))])
    counts = stage(text_counts(rows, key, text, keep=("_a", "_b")).withColumn("base_failed", base_failed()))
    # Texts without words have no mean word length either.
    chars, n_words = (F.greatest(c, F.lit(1)) for c in ("word_chars", "n_words"))
    scaled = counts.withColumns({
        "x0": F.log(chars / n_words), "x1": F.log1p(100 * F.col("n_symbols") / chars),
        "x2": F.sqrt(F.col("n_repeat_words") / n_words)})
    usual = scaled.where("NOT base_failed").select("_a", "_b", "x0", "x1", "x2")
    judged = distances(scaled, blended(grouped(usual), grouped(usual.withColumn("_b", F.lit(0).cast("long")))), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("_d") <= LIMIT)).select(
        *[c for c in counts.columns if c not in ("_a", "_b")], "kept")


def grouped(usual: DataFrame) -> DataFrame:
    return core(stage(usual))


def blended(groups: DataFrame, languages: DataFrame) -> DataFrame:
    """The estimates of every group, mixed with those of its language by their numbers of documents."""
    whole = languages.select("_a", F.col("_size").alias("_all"), *[F.col(m).alias(f"l{m}") for m in MEANS],
                             *[F.col(f"s{i}{j}").alias(f"ls{i}{j}") for i, j in SPREADS])
    own = F.pow(F.col("_size") / (F.col("_size") + BORROWED), F.lit(2))
    mixed = lambda c: own * F.col(c) + (1 - own) * F.col(f"l{c}")
    apart = [F.col(m) - F.col(f"l{m}") for m in MEANS]
    unsure = 1 + FEW / F.col("_all")
    estimates = stage(groups.join(whole, "_a").select(
        "_a", "_b", *[mixed(m).alias(m) for m in MEANS],
        *[(unsure * (mixed(f"s{i}{j}") + own * (1 - own) * apart[i] * apart[j])).alias(f"s{i}{j}") for i, j in SPREADS]))
    return small(estimates)


def small(estimates: DataFrame) -> DataFrame:
    """``estimates``, marked for a broadcast if they are few enough."""
    return F.broadcast(estimates) if estimates.count() <= BROADCAST_GROUPS else estimates


def core(usual: DataFrame) -> DataFrame:
    """Per group: mean and covariance of its core, starting from medians and going on to the closest rows each time."""
    middle = stage(usual.groupBy("_a", "_b").agg(
        F.count("*").alias("_size"), *[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(3)],
        *[F.lit(LEAST_DEVIATION[i] ** 2 if i == j else 0.0).alias(f"s{i}{j}") for i, j in SPREADS]))
    for _ in range(STEPS):
        near = distances(usual, small(middle))
        within = near.groupBy("_a", "_b").agg(F.percentile_approx("_d", CORE, 1000).alias("_far"))
        middle = stage(near.join(small(stage(within)), ["_a", "_b"]).where("_d <= _far").groupBy("_a", "_b").agg(
            F.max("_size").alias("_size"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(3)],
            *[(CONSISTENCY * F.covar_pop(f"x{i}", f"x{j}") + F.lit(LEAST_DEVIATION[i] ** 2 if i == j else 0.0)).alias(f"s{i}{j}")
              for i, j in SPREADS]))
    return middle


def distances(usual: DataFrame, middle: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with their squared Mahalanobis distance ``_d`` from their group's middle."""
    s = lambda i, j: F.col(f"s{min(i, j)}{max(i, j)}")
    minor = lambda i, j: (s((i + 1) % 3, (j + 1) % 3) * s((i + 2) % 3, (j + 2) % 3)
                          - s((i + 1) % 3, (j + 2) % 3) * s((i + 2) % 3, (j + 1) % 3))
    off = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(3)]
    whole = reduce(lambda a, b: a + b, [s(0, j) * minor(0, j) for j in range(3)])
    form = reduce(lambda a, b: a + b, [off[i] * off[j] * minor(i, j) for i in range(3) for j in range(3)])
    return usual.join(middle, ["_a", "_b"], how).withColumn("_d", form / whole)
