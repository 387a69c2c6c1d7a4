"""Find benchmark passages in training documents by winnowed fingerprints.

Both sides are cut into words.  Of every nine 5-word hashes in a row the
smallest is kept (winnowing), so any 13 words that a document shares with an
item share at least one kept hash.  Documents look their kept hashes up in
the benchmark's, and each hit is extended to the 13-word windows around it.
Items shorter than a window are matched as a whole.

The benchmark is the stated query set.  It goes to the tasks in blocks of
bounded size, and every block passes over the documents in the same stage,
so the corpus is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.words import ALPHANUMERIC, KeySet, split_words, text_slices, winnow

GRAM = 5
#: Benchmark text sent to the tasks at a time.
BLOCK_BYTES = 32 << 20


@dataclass
class Passages:
    """Distinct word windows of one length, and the items each occurs in."""

    length: int
    keys: KeySet
    item_start: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, length: int, hashes: np.ndarray, items: np.ndarray) -> Passages:
        pairs = np.unique(np.rec.fromarrays([hashes, items], names="h,i"))
        keys = KeySet(pairs.h)
        return cls(length, keys, np.searchsorted(pairs.h, keys.keys), np.asarray(pairs.i))

    def items_of(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key index its items, as (position in key, item)."""
        ends = np.append(self.item_start[1:], len(self.items))
        count = ends[key] - self.item_start[key]
        at = np.repeat(np.arange(len(key)), count)
        step = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        return at, self.items[self.item_start[key][at] + step]


@dataclass
class BenchmarkBlock:
    names: list
    prints: KeySet
    full: Passages
    short: list[Passages]


def _index(names: list, texts: pa.Array, window: int) -> BenchmarkBlock:
    prints, full, short = [], [], {}
    for row, _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, ALPHANUMERIC, lower=True)
        item = words.text_of_word() + row
        grams = words.runs(GRAM)
        prints.append(grams[_kept(words, grams, window)])
        inside = np.flatnonzero(words.within(window))
        full.append((words.runs(window)[inside], item[inside]))
        for n in np.unique(words.counts[(words.counts > 0) & (words.counts < window)]):
            which = np.flatnonzero(words.counts == n)
            first = words.bounds[which]
            short.setdefault(int(n), []).append((words.runs(int(n))[first], which + row))
    join = lambda parts: [np.concatenate(x) for x in zip(*parts)]
    return BenchmarkBlock(names, KeySet(np.concatenate([*prints, np.zeros(0, np.uint64)])),
                          Passages.of(window, *(join(full) or (np.zeros(0, np.uint64), np.zeros(0, np.int64)))),
                          [Passages.of(n, *join(parts)) for n, parts in sorted(short.items())])


def _kept(words, grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of winnowed grams.  A gram across two texts never wins a place inside one."""
    inside = words.within(GRAM)
    return np.flatnonzero(winnow(np.where(inside, grams, np.uint64((1 << 64) - 1)), window - GRAM + 1) & inside)


def _occurrences(words, block: BenchmarkBlock, window: int) -> Iterator[tuple[Passages, np.ndarray, np.ndarray]]:
    """Where the block's passages occur: (passages, first word, passage)."""
    grams = words.runs(GRAM)
    if len(grams) and len(block.prints.keys):
        kept = _kept(words, grams, window)
        hit = kept[block.prints.find(grams[kept])[0]]
        if len(hit):
            start = np.unique(hit[:, None] - np.arange(window - GRAM + 1))
            start = start[(start >= 0) & (start + window <= len(words.hashes))]
            start = start[words.within(window)[start]]
            at, key = block.full.keys.find(words.whole(start, start + window))
            yield block.full, start[at], key
    for passages in block.short:
        at, key = passages.keys.find(words.runs(passages.length))
        inside = words.within(passages.length)[at]
        yield passages, at[inside], key[inside]


def _spans(covered: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Covered word positions of each text as a flat list start, end, start, end, ..."""
    first = np.zeros(len(covered) + 1, bool)
    first[bounds] = True
    before = np.concatenate([[False], covered[:-1]]) & ~first[:-1]
    after = np.concatenate([covered[1:], [False]]) & ~first[1:]
    start, end = np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1
    base = bounds[np.searchsorted(bounds, start, "right") - 1]
    flat = np.stack([start - base, end - base], 1).ravel()
    return pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(start, bounds), pa.int32()), pa.array(flat, pa.int64()))


def _match(batch: pa.RecordBatch, block: BenchmarkBlock, window: int) -> Iterator[pa.RecordBatch]:
    text, known = batch.column("text"), batch.column("spans")
    for lo, hi, data, offsets in text_slices(text):
        words = split_words(data, offsets, ALPHANUMERIC, lower=True)
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        old = known.slice(lo, hi - lo)
        flat = old.flatten().to_numpy(zero_copy_only=False)
        if len(flat):
            flat = flat + np.repeat(words.bounds[:-1], old.value_lengths().to_numpy(zero_copy_only=False))
            np.add.at(edge, flat[::2], 1)
            np.add.at(edge, flat[1::2], -1)
        found = []
        for passages, first, key in _occurrences(words, block, window):
            np.add.at(edge, first, 1)
            np.add.at(edge, first + passages.length, -1)
            row = np.searchsorted(words.bounds, first, "right") - 1
            each = np.unique(np.stack([row, key], 1), axis=0)
            at, item = passages.items_of(each[:, 1])
            found.append(np.stack([each[at, 0], item], 1))
        covered = np.cumsum(edge[:-1]) > 0
        pairs = np.unique(np.concatenate([*found, np.zeros((0, 2), np.int64)]), axis=0)
        items = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], np.arange(hi - lo + 1)), pa.int32()),
                                         pa.array([block.names[i] for i in pairs[:, 1]], pa.string()))
        part = batch.slice(lo, hi - lo)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text"), pa.array(words.counts, pa.int64()),
             _spans(covered, words.bounds), items],
            names=["doc_id", "text", "n_words", "spans", "found"])


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The benchmark in parts of about block_bytes of text; a longer item is a part's only large one."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    part = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    for k in range(n):
        yield benchmark.where(part == k).toArrow()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document that lie in a passage shared with a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Words are runs of digits, a-z (after lower-casing A-Z) and
    non-ASCII characters.  A passage is ``window`` words in a row of an item,
    or a whole item of fewer words.

    Returns one row per input row: doc_id, n_words, spans (covered words as a
    flat list start, end, start, end, ...) and items (ids of the items whose
    passages occur, as sorted distinct strings).  A null or empty text has no
    words and no hits; a null or empty item matches nothing; an item without
    an id still covers words but cannot be listed.
    """
    spark: SparkSession = docs.sparkSession
    bench = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    out = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("items"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    for table in _blocks(bench, block_bytes):
        index = spark.sparkContext.broadcast(
            _index(table["item"].to_pylist(), table["text"].combine_chunks(), window))

        def match(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _match(batch, index.value, window)

        # the items found so far travel with the row, outside the matching step
        before = out.select(F.struct("doc_id", "items").alias("doc_id"), "text", "spans")
        schema = (f"doc_id struct<doc_id:{id_type},items:array<string>>, text string, n_words long, "
                  "spans array<long>, found array<string>")
        out = before.mapInArrow(match, schema).select(
            "doc_id.doc_id", "text", "n_words", "spans", F.concat("doc_id.items", "found").alias("items"))
    return out.select("doc_id", "n_words", "spans",
                      F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Per document its words, hit words and items, and whether it counts as contaminated.

    A document is contaminated when at least one of its words, and one in
    ``one_in``, lie in benchmark passages.  See ``benchmark_hits``.
    """
    covered = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                          F.lit(0).cast("long"), lambda a, x: a + x)
    return (benchmark_hits(docs, benchmark, window)
            .select("doc_id", "n_words", covered.alias("n_hit"), "items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the corpus held against the whole benchmark.

    ``items_sha256`` is the SHA-256 of the comma-joined item ids, so that item
    lists can be compared between runs.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
