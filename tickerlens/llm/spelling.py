"""Group spelling variants of words: slips of one character, led back to the common form.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  That holds just when their common prefix and common suffix
together reach the length of the longer word less one.  So one of the two
covers half of that: words meet only in groups of equal length (give or take
one) and equal first or last half.  Groups are cut into blocks, and each pair
of blocks is compared as one tile of padded code-point matrices.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.words import text_slices
from tickerlens.session import cut_lineage

WORD = re.compile("[A-Za-z\u00C0-\u00FF]+")
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form has at least so many times the occurrences of its variant.
FORM_RATIO = 2
#: Words on each side of a tile, bytes of text counted at once, and cells of a tile compared at once.
BLOCK_WORDS = 256
SLICE_BYTES = 8 << 20
TILE_CELLS = 1 << 22


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of whole texts, A-Z lower-cased, and how often each occurs: word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                raw, found = data.tobytes(), Counter()
                for a, b in zip(offsets[:-1], offsets[1:]):
                    # lower() of bytes changes A-Z only
                    found.update(WORD.findall(raw[a:b].lower().decode()))
                words = [w for w in found if len(w) >= min_length]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], names=["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _matrix(words: list[str], length: int) -> np.ndarray:
    """Code points of each word, padded with zeros."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many code points each row of a has in common with each row of b before the first difference."""
    return np.logical_and.accumulate(a[:, None] == b[None], axis=2).sum(2)


def _near(words: list[str], others: list[str], length: int, side: str) -> Iterator[tuple[int, np.ndarray]]:
    """Which words and others differ by one edit, the longer of them having ``length``: first row and rows of a tile."""
    forward, backward = _matrix(others, length), _matrix([w[::-1] for w in others], length)
    long = np.array([len(w) == length for w in others])
    step = max(1, TILE_CELLS // (len(others) * length))
    for at in range(0, len(words), step):
        rows = words[at:at + step]
        prefix, suffix = _shared(_matrix(rows, length), forward), _shared(_matrix([w[::-1] for w in rows], length), backward)
        near = (prefix + suffix >= length - 1) & (prefix < length) & (long | np.array([[len(w) == length] for w in rows]))
        # pairs that share the first half as well were found there
        yield at, near & (prefix < length // 2) if side == "suffix" else near


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each tile, how many others are near and the most frequent of them."""
    for part in (batch.slice(at, 200) for batch in batches for at in range(0, len(batch), 200)):
        found = []
        for tile in part.to_pylist():
            # both sides come with the most frequent words first
            words, others = ([w["word"] for w in tile[k]] for k in ("words", "others"))
            for at, near in _near(words, others, tile["length"], tile["side"]):
                count, best = near.sum(1), near.argmax(1)
                found += [(words[at + i], int(count[i]), tile["others"][best[i]]) for i in np.flatnonzero(count)]
        yield pa.RecordBatch.from_arrays([
            pa.array([w for w, _, _ in found], pa.string()), pa.array([n for _, n, _ in found], pa.int64()),
            pa.array([b for _, _, b in found], pa.struct([("less", pa.int64()), ("word", pa.string())]))], names=["word", "n_near", "best"])


def near_words(counts: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words with others one edit away: word, n_near and best (its negative count as less, and the word).

    ``counts`` has distinct words of two characters or more and their n.
    """
    length = F.length("word")
    halves = F.array(*[F.struct(F.lit(side).alias("side"), (length + more).alias("length"), half(F.col("word"), F.floor((length + more) / 2).cast("int")).alias("half"))
                       for side, half in (("prefix", F.left), ("suffix", F.right)) for more in (0, 1)])
    key = ["side", "length", "half"]
    members = counts.select("word", "n", F.inline(halves))
    shared = members.groupBy(key).count().where("count > 1").select(*key, F.ceil(F.col("count") / block_words).alias("blocks"))
    blocks = (members.join(shared, key).groupBy(*key, F.pmod(F.xxhash64("word"), "blocks").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "word"))).alias("words")))
    blocks = cut_lineage(blocks, "word-blocks")
    tiles = blocks.drop("block").join(blocks.select(*key, F.col("words").alias("others")), key)
    return tiles.mapInArrow(_compare, "word string, n_near long, best struct<less:long,word:string>").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: word and root, from word and form.

    Each round doubles how far a word has come, and counts at least double
    with each form, so a few rounds do.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = cut_lineage(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words of the documents with the commoner spelling that each is a slip of.

    ``docs`` has text; other columns are ignored, and null and empty texts
    have no words.  Returns one row per word of at least ``min_length``
    characters and ``min_count`` occurrences: word, n (occurrences), n_near
    (words one edit away), form (the most frequent of these if it has at least
    ``form_ratio`` times n, of equal ones the first in code-point order),
    form_n, and root (the last form reached from form to form, or the word).
    """
    counts = cut_lineage(word_counts(docs, min_length, min_count), "word-counts")
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    words = cut_lineage(counts.join(near_words(counts, block_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    return words.join(_roots(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
