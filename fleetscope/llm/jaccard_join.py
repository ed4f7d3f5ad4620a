"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Candidates come from partition signatures.  Two sets of similar size that are similar enough differ in at most k shingles.
The range of shingle hashes is cut into more than k partitions, so at least one partition holds the same shingles in both
sets, and its contents give both the same signature.  Very small sets differ in one shingle at most: they are signed whole
and with each one left out.  Sets that share a signature are compared exactly.

There are more partitions than needed, so similar sets share several signatures.  A set may therefore leave out a few that
very many sets have, such as those made of one common passage, and still meets every similar set in another.

Families of texts that are alike, yet not similar enough, would still be compared again and again.  Among the sets of large
buckets, shingles that only a few sets have are rare; the others are a set's core.  Two sets either share a rare shingle, or
have no more in common than the smaller core.  So sets of a bucket are compared only if their cores can take them to the
threshold; the others are compared with just those few that share a rare shingle with them.

A signature's sets are not all paired with one another.  In each round one of them (later more) is the pivot that the
others are compared with; it then leaves the bucket.  The pivot is the set with the fewest rare shingles, which is the text
that most of a family is made from.  A bucket is done as soon as all its sets are in one component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.components import connected
from fleetscope.llm.words import mix, shingles
from fleetscope.session import stage

#: Bins in the histogram of a set's hashes, each counted up to 255.  Two histograms never differ by more than the sets do.
SKETCH_BINS = 64
#: Sets from which a signature counts as common.
COMMON = 24
#: Slots in which the sets of a shingle are told apart, two in each.
SLOTS = 3
#: Ids that may be broadcast to pick rows of the documents (16 bytes each); beyond that the join shuffles.
BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Similarity:
    """``percent``: 100 * intersection must reach percent * union.  ``width``: words in a shingle."""

    percent: int = 80
    width: int = 5

    @property
    def small(self) -> int:
        """Largest size at which similar sets differ in one shingle at most."""
        return -(-(100 + self.percent) // (100 - self.percent)) - 1

    def bands(self, largest: int) -> list[tuple[int, int, int, int, int]]:
        return _bands(self.percent, self.small, 1 << max(10, int(largest).bit_length()))

    def in_reach(self, n_a: Column, core_a: Column, n_b: Column, core_b: Column) -> Column:
        """Whether sets of these sizes can be similar if all they share lies within their cores."""
        return (100 + self.percent) * F.least(core_a, core_b) >= self.percent * (n_a + n_b)


@lru_cache(maxsize=8)
def _bands(percent: int, small: int, largest: int) -> list[tuple[int, int, int, int, int]]:
    """Size bands above the small sizes: first size, last size, partitions, how many of them may be empty, and how many
    common signatures may be left out.

    Similar sets lie in the same band or in neighbouring ones; a set signs for its own band and for the next.
    """
    out, first = [], small + 1
    while first <= largest:
        last = first * 100 // percent
        differ = 2 * last * (100 - percent) // (100 + percent)
        least = -(-first * percent // 100)
        spare = max(range(differ // 4 + 2), key=lambda k: min(3.0, _margin(differ + 1 + k, least, k)))
        common = spares(last, percent)
        out.append((first, last, differ + 1 + spare + common, spare, common))
        first = last + 1
    return out


def spares(size: int, percent: int) -> int:
    """Common signatures that a set in the band up to ``size`` may leave out."""
    return size * (100 - percent) // (100 + percent) // 8 + (size > 40)


def _margin(parts: int, size: int, spare: int) -> float:
    """How far, in deviations, ``spare`` lies above the partitions that a set of ``size`` leaves empty."""
    empty = parts * (1 - 1 / parts) ** size
    return (spare + 0.5 - empty) / max(empty, 1e-9) ** 0.5


def signatures(own: np.ndarray, like: Similarity) -> np.ndarray:
    """The signatures of one sorted set of hashes.  The last two bits are 2 for small sets, else odd or even with the band."""
    n, out = len(own), []
    if not n:
        return own
    codes = mix(own)
    if n <= like.small:
        whole = codes.sum(dtype=np.uint64)
        out.append(_marked(mix(np.r_[whole, whole - codes] ^ np.uint64(like.small)), 2))
    bands = like.bands(n * 2)
    k = next(i for i, b in enumerate(bands) if n <= b[1])
    for band in range(k, k + 2) if n > like.small else range(1):
        first, _, parts, spare, _ = bands[band]
        if n * 100 < like.percent * first:
            continue  # too small for any partner in this band
        part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        salt = np.uint64((band + 1) << 40)
        out.append(_marked(mix(mix(np.add.reduceat(codes, starts)) ^ (part[starts] | salt)), band % 2))
        if parts - len(starts) > spare:  # partitions that are empty in both sets may be all that they share
            out.append(_marked(mix(np.setdiff1d(np.arange(parts, dtype=np.uint64), part[starts]) | salt), band % 2))
    return np.unique(np.concatenate(out))


def _marked(codes: np.ndarray, mark: int) -> np.ndarray:
    return codes & np.uint64(2**64 - 4) | np.uint64(mark)


def fingerprint(own: np.ndarray) -> int:
    return int(mix(np.array([mix(own ^ np.uint64(0x5bd1e995)).sum(dtype=np.uint64)]))[0].astype(np.int64)) if len(own) else 0


def sketch(own: np.ndarray) -> bytes:
    counts = np.bincount((own & np.uint64(SKETCH_BINS - 1)).astype(np.int64), minlength=SKETCH_BINS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def odd_bins(own: np.ndarray) -> bytes:
    """A bit for each of four to eight times as many bins as there are hashes: whether it holds an odd number of them."""
    bins = 1 << max(6, (4 * len(own)).bit_length())
    return np.packbits(np.bincount((own & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1 != 0).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """How many hashes two sets differ in at least, from their odd bins: every bin that differs takes one."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x))) ^ x).sum())


def _encoded(texts: pd.Series) -> Iterator[bytes]:
    return ((t or "").encode("utf-8", "replace") for t in texts)


def shingle_sets(docs: DataFrame, like: Similarity, key: str, text: str) -> DataFrame:
    """Per document: ``n_shingles``, the set's hash ``set_id`` and its ``sketch``."""

    @F.pandas_udf("struct<n_shingles: long, set_id: long, sketch: binary>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(len(s), fingerprint(s), sketch(s)) for s in shingles(_encoded(texts), like.width)]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "sketch"])

    return docs.select(F.col(key).alias("doc_id"), describe.asNondeterministic()(text).alias("s")).select("doc_id", "s.*")


def signed(docs: DataFrame, like: Similarity, text: str) -> DataFrame:
    """Rows (``signature``, ``set_id``).  Copies within a partition are signed once."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            ids, found = [], []
            for own in shingles(_encoded(batch["text"]), like.width):
                if len(own) and (i := fingerprint(own)) not in seen:
                    seen.add(i)
                    ids.append(i)
                    found.append(signatures(own, like))
                    if len(ids) >= 1000:
                        yield _rows(ids, found)
                        ids, found = [], []
            if len(seen) > 500_000:
                seen.clear()
            if ids:
                yield _rows(ids, found)

    return docs.select(F.col(text).alias("text")).mapInPandas(sign, "signature long, set_id long")


def _rows(ids: list[int], found: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"signature": np.concatenate(found).view(np.int64), "set_id": np.repeat(ids, [len(f) for f in found])})


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``doc_id``, ``n_shingles``, ``component_id``): the smallest id reachable over links of similar documents.

    ``key`` is a whole number.  Documents without words (NULL, empty, blank) link with nothing.  No link between different texts
    is lost; copies share one comparison.  Repeated rows, and different texts under one id, give a row each.  Texts that only
    rows without an id have link with their copies alone.
    """
    like = Similarity(percent, width)
    described = stage(shingle_sets(docs, like, key, text))
    sets = stage(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    roots = linked_sets(docs, sets, like, key, text)
    named = sets.select("set_id", "first_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "root").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def linked_sets(docs: DataFrame, sets: DataFrame, like: Similarity, key: str, text: str) -> DataFrame:
    """Components of similar sets as rows (``node``, ``root``)."""
    whole = Window.partitionBy("signature")
    shared = signed(docs, like, text).withColumn("low", F.min("set_id").over(whole)).withColumn(
        "high", F.max("set_id").over(whole)).where("low < high").select("signature", "set_id").distinct()
    left, close = with_cores(without_common(stage(shared), sets, like), docs, sets, like, key, text)
    links = similar_pairs(docs, sets, close, like, key, text)
    roots = connected(links)
    left = _unlinked(left, roots, like)
    pivots = 1
    while not left.isEmpty():
        ranked = left.withColumn("place", F.row_number().over(whole.orderBy("rare", "set_id")))
        pivot = ranked.where(F.col("place") <= pivots).select(
            "signature", F.col("set_id").alias("a"), F.col("place").alias("at"), F.col("root").alias("root_a"),
            F.col("n").alias("n_a"), F.col("core").alias("core_a"))
        pairs = ranked.join(pivot, "signature").where("place > at AND root <> root_a").where(
            like.in_reach(F.col("n_a"), F.col("core_a"), F.col("n"), F.col("core"))).select("a", F.col("set_id").alias("b"))
        found = similar_pairs(docs, sets, pairs.distinct(), like, key, text)
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = connected(links)
        left = _unlinked(ranked.where(F.col("place") > pivots), roots, like)
        pivots *= COMMON
    return roots


def _unlinked(left: DataFrame, roots: DataFrame, like: Similarity) -> DataFrame:
    """The signatures whose sets are not all in one component, with each set's component.  Sets that are out of reach of all
    others leave them."""
    whole = Window.partitionBy("signature")
    named = _within_reach(left, like).select("signature", "set_id", "rare", "n", "core").join(
        roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    return stage(named.withColumn("low", F.min("root").over(whole)).withColumn(
        "high", F.max("root").over(whole)).where("low < high").drop("low", "high"))


def _within_reach(left: DataFrame, like: Similarity) -> DataFrame:
    """``left`` without the sets whose core, or whose size, no set of the same signature can match."""
    whole = Window.partitionBy("signature")
    spare = (100 + like.percent) * F.col("core") - like.percent * F.col("n")
    return left.withColumn("spare", spare).withColumn("least", F.min("n").over(whole)).withColumn("most", F.max("spare").over(whole)).where(
        (F.col("spare") >= like.percent * F.col("least")) & (F.col("most") >= like.percent * F.col("n"))).drop("spare", "least", "most")


def without_common(shared: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """``shared`` without the common signatures of those sets that have no more of them than they can spare.

    Similar sets share more partitions than can be spared.  If all those were common, both sets would have too many to
    leave any out; so they still meet.
    """
    percent, small = like.percent, like.small
    most = F.count("*").over(Window.partitionBy("signature"))
    mark = F.pmod("signature", F.lit(4))
    sized = shared.withColumn("mark", mark).withColumn("common", (most > COMMON) & (F.col("mark") < 2))
    counted = sized.where("common").groupBy("set_id", "mark").agg(F.count("*").alias("n_common"))

    @F.pandas_udf("int")
    def can_spare(n: pd.Series, marks: pd.Series) -> pd.Series:
        bands = _bands(percent, small, 1 << max(10, int(n.max() * 2).bit_length())) if len(n) else []
        last = np.array([b[1] for b in bands])
        own = np.searchsorted(last, n.to_numpy())
        band = own + (own % 2 != marks.to_numpy())  # of its own band and the next, the one with this mark
        return pd.Series(np.array([b[4] for b in bands], np.int32)[band] if len(n) else [], dtype="int32")

    dropped = counted.join(sets.select("set_id", "n"), "set_id").where(
        F.col("n_common") <= can_spare("n", "mark")).select("set_id", "mark", F.lit(True).alias("common"))
    return stage(sized.join(dropped, ["set_id", "mark", "common"], "left_anti").select("signature", "set_id"))


def with_cores(shared: DataFrame, docs: DataFrame, sets: DataFrame, like: Similarity, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``shared`` with each set's size ``n``, number of ``rare`` shingles and its ``core``: how many are not rare, if
    that is known of all sets of the signature, else all.  Then the pairs (``a``, ``b``) of sets that have a rare shingle in common and are out of reach by their cores."""
    width = like.width
    whole = Window.partitionBy("signature")

    @F.pandas_udf("array<long>")
    def listed(texts: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([s.view(np.int64) for s in own_sets(texts, ids, width)], dtype=object)

    sized = stage(shared.withColumn("large", F.count("*").over(whole) > COMMON))
    members = sized.where("large").select("set_id").distinct()
    # A shingle's sets are told by the least and greatest id in each slot.  It is rare if these are all of them.
    slot = lambda k: F.when(F.pmod("set_id", F.lit(SLOTS)) == k, F.col("set_id"))
    holders = F.array_distinct(F.array_compact(F.array(*[end(slot(k)) for k in range(SLOTS) for end in (F.min, F.max)])))
    rare = texts_of(docs, sets, members, key, text).select("set_id", F.explode(listed("_text", "set_id")).alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("times"), holders.alias("holders")).where(F.size("holders") == F.col("times"))
    own = rare.select(F.explode("holders").alias("set_id"), "holders").groupBy("set_id").agg(
        F.count("*").alias("rare"), F.array_distinct(F.flatten(F.collect_set(F.when(F.size("holders") > 1, F.col("holders"))))).alias("near"))
    known = stage(members.join(sets.select("set_id", "n"), "set_id").join(own, "set_id", "left").withColumn("rare", F.coalesce("rare", F.lit(0))))
    side = lambda c: known.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), (F.col("n") - F.col("rare")).alias(f"core_{c}"))
    close = known.select(F.col("set_id").alias("a"), F.explode("near").alias("b")).where("a < b").join(side("a"), "a").join(side("b"), "b").where(
        ~like.in_reach(F.col("n_a"), F.col("core_a"), F.col("n_b"), F.col("core_b"))).select("a", "b")
    left = sized.join(sets.select("set_id", "n"), "set_id").join(known.select("set_id", "rare"), "set_id", "left")
    # A set that is in no large bucket may hold shingles that count as rare in others.
    core = F.when(F.min(F.col("rare").isNotNull()).over(whole), F.col("n") - F.col("rare")).otherwise(F.col("n"))
    return left.select("signature", "set_id", F.coalesce("rare", F.lit(0)).alias("rare"), "n", core.alias("core")), close


def own_sets(texts: pd.Series, ids: pd.Series, width: int) -> Iterator[np.ndarray]:
    """The shingles of each text, or none where the text is not that of the set: its id may stand for several documents."""
    for own, i in zip(shingles(_encoded(texts), width), ids):
        yield own if fingerprint(own) == i else own[:0]


def texts_of(docs: DataFrame, sets: DataFrame, ids: DataFrame, key: str, text: str) -> DataFrame:
    """The texts (``set_id``, ``_text``) under the id that stands for each of the sets ``ids``: one, if ids are not repeated."""
    needed = stage(ids.join(sets, "set_id").select("set_id", F.col("first_id").alias("_id")))
    needed = F.broadcast(needed) if needed.count() <= BROADCAST_IDS else needed
    return docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(needed, "_id").select("set_id", "_text")


def similar_pairs(docs: DataFrame, sets: DataFrame, pairs: DataFrame, like: Similarity, key: str, text: str) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids that reach the similarity.

    Sizes and sketches rule out most of the others, odd bins nearly all that are left; so few whole sets are moved.
    """
    percent, width = like.percent, like.width

    @F.pandas_udf("boolean")
    def may_reach(n_a: pd.Series, n_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, SKETCH_BINS).astype(np.int16) for s in (a, b))
        return pd.Series(np.abs(x - y).sum(axis=1) * (100 + percent) <= (n_a + n_b).to_numpy() * (100 - percent))

    @F.pandas_udf("boolean")
    def reaches(a: pd.Series, b: pd.Series) -> pd.Series:
        def similar(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)

    @F.pandas_udf("boolean")
    def differ_little(n_a: pd.Series, n_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        least = np.array([least_difference(x, y) for x, y in zip(a, b)], np.int64)
        return pd.Series(least * (100 + percent) <= (n_a + n_b).to_numpy() * (100 - percent))

    def with_both(likely: DataFrame, packed: Callable[[np.ndarray], bytes]) -> DataFrame:
        """``likely`` with each side's shingles as ``packed`` bytes."""
        @F.pandas_udf("binary")
        def pack(texts: pd.Series, ids: pd.Series) -> pd.Series:
            return pd.Series([packed(s) if len(s) else b"" for s in own_sets(texts, ids, width)], dtype=object)

        needed = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        bodies = stage(texts_of(docs, sets, needed, key, text).select(
            "set_id", pack.asNondeterministic()("_text", "set_id").alias("body")).where(F.octet_length("body") > 0))
        body = lambda c: bodies.select(F.col("set_id").alias(c), F.col("body").alias(f"body_{c}"))
        return likely.join(body("a"), "a").join(body("b"), "b")

    side = lambda c: sets.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    likely = stage(likely.where(may_reach("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b", "n_a", "n_b"))
    likely = stage(with_both(likely, odd_bins).where(differ_little("n_a", "n_b", "body_a", "body_b")).select("a", "b").distinct())
    return stage(with_both(likely, np.ndarray.tobytes).where(reaches("body_a", "body_b")).select("a", "b").distinct())


def keep_one(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of every group of near duplicates.

    Of rows with the same id and text one stays.  Different texts under one id all stay if one of them does, and so do rows
    without an id.
    """
    found = near_duplicates(docs, percent, width).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min(F.col("doc_id") != F.col("component_id")).alias("_other"), F.count("*").alias("_times"))
    found = stage(found.where("_other OR _times > 1"))
    # With few enough ids to leave out, the texts need not be shuffled.
    few = found.count() <= BROADCAST_IDS
    some = lambda condition: F.broadcast(found.where(condition).select("doc_id")) if few else found.where(condition).select("doc_id")
    repeated = some("NOT _other")
    once = docs.join(some("TRUE"), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
