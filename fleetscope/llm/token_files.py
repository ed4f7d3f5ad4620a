"""Binary files of token ids with direct access to every token.

The ids of all documents follow one another in key order.  They are stored as directly addressable codes: one byte of every
id, then the next byte of those ids that need one, and so on.  A bitmap on each level marks the ids that go on, and a
directory of running counts tells where on the next level they do.  So any token is found by a few look-ups, without decoding
those around it, while most ids take two bytes.

Spark's own text writer stores the files, one per row, and its commit protocol keeps them whole when executors are lost.
It ends each with a line feed, which readers ignore.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Ids in a file, about; a document is never divided.
FILE_TOKENS = 4_000_000
#: Bytes of text that are encoded together, about, and bytes of pieces and their ids remembered before the memory is started anew.
TEXT_BYTES, REMEMBERED = 4_000_000, 40_000_000
#: Pieces of text looked up at once, and pieces that the tokenizer gets as one text.
PIECES, SIDE_BY_SIDE = 2_000_000, 20_000
#: The last byte but one of all white space beyond ASCII.
WIDE_SPACES = np.array([0xC2, 0x80, 0x81, 0x9A], np.uint8)
MAGIC = int.from_bytes(b"TOKENS01", "little")
#: A missing document id, as it stands in a file.
NO_ID = np.iinfo(np.int64).min


def pack(ids: np.ndarray) -> list[np.ndarray]:
    """The code levels of ``ids``: for each, its bytes, the bitmap of ids that go on and the counts before each 64 of them."""
    out = []
    while len(ids):
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
        before = np.cumsum(np.bitwise_count(bits), dtype="<u8") - np.bitwise_count(bits)
        out += [(ids & 0xFF).astype("u1"), bits, before.astype("<u4")]
        ids = ids[more] >> 8
    return out


class TokenFile:
    """A file's content: ``keys`` of its documents, ``starts`` of their ids (one more than documents) and the ids."""

    def __init__(self, content: bytes):
        head = np.frombuffer(content, "<i8", 3)
        if head[0] != MAGIC:
            raise ValueError("not a token file")
        docs, levels = int(head[1]), int(head[2])
        sizes = np.frombuffer(content, "<i8", levels, 24)
        at = 24 + 8 * levels
        self.keys = np.frombuffer(content, "<i8", docs, at)
        self.starts = np.frombuffer(content, "<i8", docs + 1, at + 8 * docs)
        at += 16 * docs + 8
        self.levels = []
        for size in sizes.tolist():
            words = -(-size // 64)
            self.levels.append((np.frombuffer(content, "u1", size, at), np.frombuffer(content, "<u8", words, at + size),
                                np.frombuffer(content, "<u4", words, at + size + 8 * words)))
            at += size + 12 * words

    @staticmethod
    def content(keys: list[int], ids: list[np.ndarray]) -> bytes:
        levels = pack(np.concatenate(ids).astype("<u4"))
        head = [MAGIC, len(keys), len(levels) // 3, *map(len, levels[::3]), *keys, *np.cumsum([0, *map(len, ids)])]
        return b"".join([np.array(head, "<i8").tobytes(), *(x.tobytes() for x in levels)])

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at any ``places`` of the file."""
        out = np.zeros(len(places), "<u4")
        open_ = np.arange(len(places))
        for shift, (low, bits, before) in enumerate(self.levels):
            out[open_] |= low[places].astype("<u4") << np.uint32(8 * shift)
            word, bit = bits[places >> 6], (places & 63).astype("<u8")
            more = (word >> bit & np.uint64(1)).astype(bool)
            inside = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places, open_ = (before[places >> 6] + inside)[more].astype(np.int64), open_[more]
            if not len(open_):
                break
        return out


def word_starts(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text, and the end, whether white space begins there behind another sign.  No token spans such a
    place.  Some places are left out: those behind characters that share bytes with white space beyond ASCII."""
    white = (data == 32) | (data - np.uint8(9) < 5)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = white[1:] & ~white[:-1]
    at = np.flatnonzero(starts)
    starts[at[(data[at - 1] >= 0x80) & np.isin(data[at - 2], WIDE_SPACES)]] = False
    return starts


def parts_of(array: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, one after the other, and where each begins (and the last ends)."""
    _, places, data = array.buffers()
    places = np.frombuffer(places, np.int64, len(array) + 1, 8 * array.offset)
    return np.frombuffer(data or b"", np.uint8)[places[0]:places[-1]], places - places[0]


def from_parts(data: np.ndarray, places: np.ndarray) -> pa.LargeBinaryArray:
    """The opposite of ``parts_of``."""
    return pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])


class LibraryModel:
    """A tokenizer from the library of that name, for short pieces of text."""

    def __init__(self, spec: str):
        # Spark runs a worker per core, so the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """The packed ids of each piece.

        Pieces stand side by side where white space follows another sign: they are encoded as one text, and the lengths of its
        tokens tell where each piece ends.
        """
        data, places = parts_of(pieces)
        cuts = np.union1d(places[~word_starts(data)[places]], places[::SIDE_BY_SIDE])
        texts = (data[a:b].tobytes().decode() for a, b in pairwise(cuts.tolist()))
        # One text at a time, as the library's own results take some hundred bytes a token.
        found = (self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids for text in texts)
        ids = np.concatenate([np.array(ids, "<u4") for ids in found])
        return from_parts(ids, 4 * np.searchsorted(np.cumsum(self.bytes[ids]), places, side="right"))


class PieceEncoder:
    """Encodes every distinct piece of text once, as far as it remembers.  Pieces end where white space follows another sign,
    which no token spans."""

    def __init__(self, model: LibraryModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known = self.codes = pa.array([], pa.large_binary())

    def encode_batch(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not len(texts):
            return []
        data, places = parts_of((texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_binary()))
        starts = word_starts(data)
        starts[places] = True
        starts = np.flatnonzero(starts)
        pieces = from_parts(data, starts)
        codes = [self.look_up(pieces.slice(at, PIECES)) for at in range(0, len(pieces), PIECES)]
        ids, ends = parts_of(pa.concat_arrays([self.codes[:0], *codes]))
        ids, ends = ids.view("<u4"), ends[np.searchsorted(starts, places)] // 4
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def look_up(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """The packed ids of each piece; those not met before are encoded first, all together."""
        if self.known.nbytes + self.codes.nbytes > REMEMBERED:
            self.forget()
        # Known pieces come first, so they keep their numbers and new ones follow.
        numbered = pa.chunked_array([self.known, pieces]).dictionary_encode().chunks[-1]
        if new := len(numbered.dictionary) - len(self.known):
            self.codes = pa.concat_arrays([self.codes, self.model.encode(numbered.dictionary[-new:])])
            self.known = numbered.dictionary
        return self.codes.take(numbered.indices)


@lru_cache(maxsize=1)
def encoder_of(spec: str) -> PieceEncoder:
    """The encoder of this worker process; it outlives single tasks."""
    return PieceEncoder(LibraryModel(spec))


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of ``size`` bytes or more, but for the last."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.concat_batches(held)
            held, total = [], 0
    if held:
        yield pa.concat_batches(held)


def write(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` and write the files to a new folder, documents in ascending ``key`` (a whole number; NULL first), each
    with ``end_id`` behind it.  NULL counts as empty text; repeated rows are all written.

    ``tokenizer``: a tokenizer JSON file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, ids, size = encoder_of(spec.value), [], [], 0
        file = lambda: pa.record_batch({"content": pa.array([TokenFile.content(keys, ids)], pa.binary())})
        for batch in gathered(batches, TEXT_BYTES):
            own = batch["key"].fill_null(int(NO_ID)).to_pylist()
            for doc, found in zip(own, encoder.encode_batch(batch["text"].fill_null(""))):
                keys.append(doc)
                ids.append(np.append(found, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= FILE_TOKENS:
                    yield file()
                    keys, ids, size = [], [], 0
        if keys:
            yield file()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``place`` of its first id in its file, packed ``ids`` (4 bytes each) and the
    ``file`` (its name, first and last document, and number of ids)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                stored = TokenFile(content.as_buffer())
                file = {"first": int(stored.keys[0]), "last": int(stored.keys[-1]), "name": name, "tokens": int(stored.starts[-1])}
                # Some thousand documents at a time, so that a batch stays small.
                for at in range(0, len(stored.keys), 4096):
                    keys, starts = stored.keys[at: at + 4096], stored.starts[at: at + 4097]
                    ids = stored.at(np.arange(starts[0], starts[-1]))
                    own = [ids[a:b].tobytes() for a, b in zip(starts[:-1] - starts[0], starts[1:] - starts[0])]
                    yield pa.record_batch({
                        "doc_id": pa.array(keys, pa.int64(), mask=keys == NO_ID), "place": pa.array(starts[:-1]),
                        "ids": pa.array(own, pa.binary()), "file": pa.array([file] * len(keys))})

    found = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return found.mapInArrow(documents, "doc_id long, place long, ids binary, file struct<first: long, last: long, name: string, tokens: long>")


def with_start(docs: DataFrame) -> DataFrame:
    """Turn ``file`` and ``place`` into ``start``: the number of ids of all documents before.  The files are counted, one
    row for each; pass a stored table, as it is read twice."""
    before = F.sum("file.tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = docs.select("file").distinct().select(F.col("file.name").alias("_name"), F.coalesce(before, F.lit(0)).alias("_before"))
    return docs.join(files, F.col("file.name") == F.col("_name")).withColumn("start", F.col("_before") + F.col("place")).drop(
        "_name", "_before", "file", "place")
