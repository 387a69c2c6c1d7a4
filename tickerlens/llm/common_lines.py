"""Remove lines that many documents share, such as menus, licences and footers.

The documents' distinct line keys are counted.  Those found in enough
documents go into an index of shards, each a minimal perfect hash function
over its keys with two arrays behind it: a fingerprint, which tells a key of
the index from any other line, and the number of documents.  Tasks hold the
arrays and look up the lines of their own documents, so neither lines nor
documents are shuffled to meet each other.

A key takes about 17 bytes.  They are sent out in blocks of bounded
size; each further block costs one more pass over the documents.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.words import mix, text_slices
from tickerlens.session import cut_lineage

MIN_DOCUMENTS = 10
BLANK = b" \t\n\x0b\x0c\r"
#: Keys a shard holds on average, and bytes of shards that tasks hold at once.
SHARD_KEYS = 100_000
BLOCK_BYTES = 128 << 20


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: the line without blanks at its ends, A-Z lower-cased."""
    return line.strip(BLANK).lower()


def hash_keys(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each key, one row a key."""
    return np.frombuffer(b"".join(hashlib.blake2b(k, digest_size=16).digest() for k in keys), np.uint64).reshape(-1, 2)


def _documents(column: pa.Array) -> Iterator[tuple[int, int, list[list[bytes]]]]:
    """Slices of rows with the lines of each row's text."""
    for lo, hi, data, offsets in text_slices(column):
        raw = data.tobytes()
        yield lo, hi, [raw[a:b].split(b"\n") for a, b in zip(offsets[:-1], offsets[1:])]


class PerfectHash:
    """Numbers 0 to n - 1 for n known keys, without storing the keys.

    Each level has a bit for every slot that exactly one of the keys left
    falls on; the others go on to the next level.  A key's number is the count
    of set bits before its own.  ``words`` holds the bits of all levels.
    """

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words
        count = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(count) - count

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Over distinct keys, given as rows of two 64-bit hashes."""
        sizes, bits = [], [np.zeros(0, bool)]
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            slots = cls._slots(keys, len(sizes), size)
            single = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            bits.append(single)
            keys = keys[~single[slots]]
        return cls(sizes, np.packbits(np.concatenate(bits), bitorder="little").view("<u8"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that it wasn't built over."""
        out, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = self._slots(keys[left], level, size) + start
            word, bit = self.words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[slots >> 6] + lower)[hit]
            left, start = left[~hit], start + size
        return out


def line_counts(docs: DataFrame) -> DataFrame:
    """Distinct line keys as two hashes (h, g), and in how many documents each is found."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in _documents(batch.column("text")):
                found = Counter(k for lines in texts for k in set(map(line_key, lines)) if k)
                hashes = hash_keys([*found]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array([*found.values()], pa.int64())],
                                                 names=["h", "g", "documents"])

    return (docs.select("text").mapInArrow(count, "h long, g long, documents long")
            .groupBy("h", "g").agg(F.sum("documents").alias("documents")))


def line_index(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Shards of the index over line keys found in at least ``min_documents`` documents.

    Columns: shard, shards (their number), sizes and words (the perfect hash),
    fingerprints, documents, and bytes of all these.  Empty lines are never in it.
    """
    common = cut_lineage(line_counts(docs).where(F.col("documents") >= min_documents), "common-lines")
    shards = common.count() // shard_keys + 1

    def build(rows: pa.Table) -> pa.Table:
        keys = np.stack([rows.column(c).to_numpy().view(np.uint64) for c in ("h", "g")], axis=1)
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed.find(keys))
        parts = [hashed.words.tobytes(), keys[order, 1].tobytes(), rows.column("documents").to_numpy()[order].tobytes()]
        return pa.table({"shard": rows.column("shard")[:1], "shards": [shards], "sizes": pa.array([hashed.sizes], pa.list_(pa.int64())),
                         "words": parts[:1], "fingerprints": parts[1:2], "documents": parts[2:], "bytes": [sum(map(len, parts))]})

    return cut_lineage(common.withColumn("shard", F.pmod("h", F.lit(shards))).groupBy("shard").applyInArrow(
        build, "shard long, shards long, sizes array<long>, words binary, fingerprints binary, documents binary, bytes long"), "line-index")


class LineIndex:
    """Some shards of the index, ready for lookups."""

    def __init__(self, rows: list):
        self.shards = rows[0].shards if rows else 1
        self.parts = {r.shard: (PerfectHash(r.sizes, np.frombuffer(r.words, np.uint64)), np.frombuffer(r.fingerprints, np.uint64),
                                np.frombuffer(r.documents, np.int64)) for r in rows}

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each key is found; 0 if these shards don't have it."""
        out = np.zeros(len(keys), np.int64)
        shard = keys[:, 0].view(np.int64) % self.shards
        for k, (hashed, fingerprints, counts) in self.parts.items():
            at = np.flatnonzero(shard == k)
            number = hashed.find(keys[at])
            known = (number >= 0) & (fingerprints[number] == keys[at, 1])
            out[at[known]] = counts[number[known]]
        return out


def _drop(batches: Iterator[pa.RecordBatch], index: LineIndex, min_documents: int) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id, text, n_lines and n_dropped with the index's lines taken out."""
    for batch in batches:
        for lo, hi, texts in _documents(batch.column("text")):
            keys = [[line_key(line) for line in lines] for lines in texts]
            distinct = [*set().union(*keys).difference([b""])]
            common = {k for k, n in zip(distinct, index.documents(hash_keys(distinct))) if n >= min_documents}
            kept = [[line for line, k in zip(lines, ks) if k not in common] for lines, ks in zip(texts, keys)]
            part = batch.slice(lo, hi - lo)
            before, total = part.column("n_dropped").to_numpy(), np.array([*map(len, texts)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([b"\n".join(lines).decode() for lines in kept], pa.string()),
                 pa.array(np.maximum(part.column("n_lines").to_numpy(), total)),
                 pa.array(before + total - np.array([*map(len, kept)]))],
                names=["doc_id", "text", "n_lines", "n_dropped"])


def without_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, shard_keys: int = SHARD_KEYS,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` documents share.

    ``docs`` has doc_id and text; other columns are left out.  Each row counts
    as one document, ids null or repeated included.  Returns doc_id, text (the
    other lines), n_lines (before) and n_dropped.  Lines are equal if they
    differ only in blanks at their ends or in the case of A-Z; all lines of a
    common key go, in every document.  Empty lines stay.  A null or empty text
    is one empty line.  An empty table gives an empty one.
    """
    index = line_index(docs, min_documents, shard_keys)
    sizes = index.select("shard", "bytes").orderBy("shard").collect()
    blocks = [[r.shard for _, r in block] for _, block in groupby(
        zip(accumulate(r.bytes for r in sizes), sizes), lambda pair: pair[0] // block_bytes)]
    left = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    for k, block in enumerate(blocks or [[]]):
        if k:
            left = cut_lineage(left, "fewer-lines")
        shared = docs.sparkSession.sparkContext.broadcast(index.where(F.col("shard").isin(block)).collect())
        left = left.mapInArrow(lambda batches, shared=shared: _drop(batches, LineIndex(shared.value), min_documents), left.schema)
    return left


def documents_without_common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because many share them, and a digest of what is left."""
    left = without_common_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
