"""Remove passages that an earlier document already has, by factors cut where the content says.

A window is 50 words in a row.  Each window belongs to the smallest 12-word hash
in it, its anchor; windows in a row with one anchor are a factor.  Anchors are
chosen by content, so a shared passage has the same factors wherever it stands.
All documents' factors are the reference: a factor whose whole text stands in an
earlier document is a repeat as it is.  Where the anchor is shared but the texts
around it differ, a passage begins or ends within the factor, and its windows
are checked one by one.

Only hashes are grouped over the corpus: one per factor, and one per window at
the ends of passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.words import NOT_BLANK, Words, sliding, split_words, text_slices
from tickerlens.session import cut_lineage

WINDOW = 50
ANCHOR = 12


def _factors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors as (first window, last window, anchor hash); a window is named by its first word."""
    windows = np.flatnonzero(words.within(WINDOW))
    if not len(windows):
        return windows, windows, np.zeros(0, np.uint64)
    anchor = sliding(np.minimum, words.runs(ANCHOR), WINDOW - ANCHOR + 1)[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)
    at = np.flatnonzero(new)
    return windows[at], windows[np.append(at[1:], len(windows)) - 1], anchor[at]


def _words_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Words]]:
    for lo, hi, data, offsets in text_slices(batch.column("text")):
        yield lo, hi, split_words(data, offsets, NOT_BLANK, lower=False)


def _list_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, _, words in _words_of(batch):
            first, last, anchor = _factors(words)
            row = np.searchsorted(words.bounds, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row + lo)), pa.array((first - words.bounds[row]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(anchor.view(np.int64)),
                 pa.array(words.whole(first, last + WINDOW).view(np.int64))],
                names=["doc_id", "first", "windows", "anchor", "content"])


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the named factors of each document."""
    for batch in batches:
        for lo, hi, words in _words_of(batch):
            named = batch.column("factors").slice(lo, hi - lo)
            flat = named.flatten()
            row = np.repeat(np.arange(hi - lo), named.value_lengths().to_numpy())
            count = flat.field("windows").to_numpy().astype(np.int64)
            start = flat.field("first").to_numpy() + words.bounds[row]
            at = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            row = np.repeat(row, count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row + lo)), pa.array((at - words.bounds[row]).astype(np.int32)),
                 pa.array(words.whole(at, at + WINDOW).view(np.int64))], names=["doc_id", "first", "content"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words left of each document without its repeated windows."""
    for batch in batches:
        for lo, hi, words in _words_of(batch):
            named = batch.column("repeats").slice(lo, hi - lo)
            flat = named.flatten()
            base = np.repeat(words.bounds[:-1], named.value_lengths().fill_null(0).to_numpy())
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            start = flat.field("first").to_numpy() + base
            np.add.at(edge, start, 1)
            np.add.at(edge, start + flat.field("windows").to_numpy() + WINDOW - 1, -1)
            keep = np.cumsum(edge[:-1]) == 0
            # kept words end to end, each with one blank before it
            size = np.where(keep, words.end - words.start + 1, 0)
            total = np.concatenate([[0], np.cumsum(size)])
            kept, length = words.start[keep], size[keep]
            source = np.arange(total[-1]) + np.repeat(kept - 1 - np.cumsum(length) + length, length)
            text = words.data[np.maximum(source, 0)] if len(source) else np.zeros(0, np.uint8)
            text[total[:-1][keep]] = 0x20
            ends, raw = total[words.bounds], text.tobytes()
            texts = [raw[a + 1:b] for a, b in zip(ends[:-1], ends[1:])]
            removed = np.concatenate([[0], np.cumsum(~keep)])[words.bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(lo, hi - lo), pa.array(words.counts, pa.int64()), pa.array(np.diff(removed), pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def _earlier(rows: DataFrame, key: str) -> DataFrame:
    """For each key that several documents have, the first of them."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest")).where("origin < latest").drop("latest")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the passages of 50 or more words that an earlier one has.

    ``docs`` has doc_id (unique, orderable) and text; other columns are ignored.
    Words are parted by ASCII white space and compared as they are.  A word goes
    if a window of 50 words around it also stands in a document with a smaller
    doc_id; repeats within one document stay.  Returns one row per input row:
    doc_id, n_words, n_removed, kept_text (the words left, joined by blanks) and
    its SHA-256.  A null or empty text has no words, and a row without doc_id
    loses none and takes none from others.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    named = docs.where("doc_id is not null")
    factors = named.mapInArrow(_list_factors, f"doc_id {id_type}, first int, windows int, anchor long, content long")
    shared = factors.groupBy("anchor").agg(
        F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest"),
        (F.min("content") == F.max("content")).alias("alike")).where("origin < latest").drop("latest")
    known = cut_lineage(factors.join(shared, "anchor"), "shared-factors")
    whole = known.where(~F.col("alike")).join(_earlier(known.where(~F.col("alike")), "content").withColumnRenamed("origin", "whole"), "content", "left")
    whole = cut_lineage(whole.withColumn("repeat", F.coalesce(F.col("whole") < F.col("doc_id"), F.lit(False))), "passage-ends")
    # a factor that repeats as a whole needs no closer look, but others may repeat a part of its text
    open_ = whole.where((~F.col("repeat")))
    ends = open_.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("factors"))
    windows = cut_lineage(named.join(ends, "doc_id").mapInArrow(_list_windows, f"doc_id {id_type}, first int, content long"), "end-windows")
    single = windows.join(_earlier(windows, "content"), "content").where("origin < doc_id")
    repeats = (known.where("alike and origin < doc_id").select("doc_id", "first", "windows")
               .unionByName(whole.where("repeat").select("doc_id", "first", "windows"))
               .unionByName(single.select("doc_id", "first", F.lit(1).alias("windows"))))
    repeats = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("repeats"))
    none = F.array().cast("array<struct<first:int,windows:int>>")
    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", F.coalesce("repeats", none).alias("repeats")).mapInArrow(
        _remove, f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string, kept_text string")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document of the corpus is new, and the hash of what is."""
    return without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("kept_text")
