"""Score documents for toxicity with two class-conditional language models.

One model describes toxic documents, one ordinary documents.  Both are
interpolated Kneser-Ney models of a word after the one before it.  A pair of
words counts by the number of documents it occurs in, not by repeats, and each
count is discounted.  What the discount takes goes to the continuation
probability of the word, made from the number of distinct words it follows.
That in turn is drawn towards the continuation counts of both classes together.
The discount is as large as chance could explain, so a rare expression has the
same probability under both models and adds nothing.  A word that no labelled
document has is judged by its first characters: by the number of distinct
words in each class that begin so.

A document's score compares its log-likelihoods under the models, divided by
its length.  Counts are kept in tables under full 64-bit hashes, so they grow
with the labelled text and no two expressions share a count.  Only expressions
that tell the classes apart are sent to the tasks that score; each stands in
more documents of a class than chance explains, at least two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.words import ALPHANUMERIC, KeySet, Words, mix, split_words, stems, text_slices
from tickerlens.session import cut_lineage

CLASSES = ("toxic", "ordinary")
#: Characters by which words that no labelled document has are judged.
STEM_CHARACTERS = 5
#: Labelled rows that the models are fitted on, at most; chosen by a hash of the id.
TRAINING_ROWS = 50_000
#: Standard deviations by which class counts are discounted, and the smallest log-likelihood
#: ratio that counts, for a word or stem and for a pair; see ``cross_validate``.
DISCOUNT = 2.0
LEAST_RATIO = (1.0, 2.0)
THRESHOLD = 0.7


def _previous(words: Words) -> np.ndarray:
    """Hash of the word before each word; 0 at the start of a text."""
    before = np.zeros_like(words.hashes)
    before[1:] = words.hashes[:-1]
    before[words.bounds[:-1][words.counts > 0]] = 0
    return before


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary documents each pair of words occurs."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets, ALPHANUMERIC, lower=True)
            stem = stems(words, STEM_CHARACTERS)
            rows = np.rec.fromarrays([_previous(words), words.hashes, words.text_of_word()], names="previous,word,text")
            order = np.lexsort((rows.text, rows.word, rows.previous))
            rows, stem = rows[order], stem[order]
            new = np.ones(len(rows), bool)
            new[1:] = rows[1:] != rows[:-1]
            rows, stem = rows[new], stem[new]
            label = toxic[lo:hi][rows.text]
            first = np.ones(len(rows), bool)
            first[1:] = (rows.previous[1:] != rows.previous[:-1]) | (rows.word[1:] != rows.word[:-1])
            at = np.flatnonzero(first)
            if len(at):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.previous[at].view(np.int64)), pa.array(rows.word[at].view(np.int64)), pa.array(stem[at].view(np.int64)),
                     *(pa.array(np.add.reduceat((label == k).astype(np.int64), at)) for k in (1, 0))],
                    names=["previous", "word", "stem", *CLASSES])


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out third: doc_id and toxic."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    return (known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def _moved(counted: str, share: Column, discount: float) -> tuple[Column, Column]:
    """The count to expect of a class that has ``share`` of all counts, and how far its own count surely differs."""
    expected = (F.col("toxic") + F.col("ordinary")) * share
    over = F.col(counted) - expected
    return expected, F.signum(over) * F.greatest(F.abs(over) - discount * F.sqrt(expected + 0.25), F.lit(0.0))


def _lowest_order(counts: DataFrame, discount: float) -> DataFrame:
    """Adds p_toxic and p_ordinary, the class shares after the discount."""
    size = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CLASSES)).first()
    total = max(sum(size), 1)
    # a class without any count is like both together
    held = {c: sum(_moved(c, F.lit(size[c] / total), discount)) if size[c] else F.col("toxic") + F.col("ordinary") for c in CLASSES}
    sums = counts.agg(*(F.sum(x).alias(c) for c, x in held.items())).first()
    return counts.select("*", *((x / (sums[c] or 1)).alias(f"p_{c}") for c, x in held.items()))


def telling_expressions(docs: DataFrame, training: DataFrame, discount: float = DISCOUNT,
                        least_ratio: tuple[float, float] = LEAST_RATIO) -> DataFrame:
    """Log-likelihood ratios that tell the classes apart: kind, previous, word and ratio.

    A row of kind ``pair`` is for ``word`` after ``previous``, one of kind
    ``word`` for a word after any other, and one of kind ``backoff`` is added
    to the latter after ``previous``.  One of kind ``stem`` is for words that
    begin so and have no row; a known word that tells nothing has a row with
    ratio 0 where its stem tells something.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(training), "doc_id").select("text", "toxic")
    pairs = cut_lineage(marked.mapInArrow(_count, "previous long, word long, stem long, toxic long, ordinary long")
                        .groupBy("previous", "word").agg(F.min("stem").alias("stem"), *(F.sum(c).alias(c) for c in CLASSES)), "toxicity-pairs")
    continued = cut_lineage(pairs.groupBy("word").agg(F.min("stem").alias("stem"), *(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES)), "toxicity-words")
    words = _lowest_order(continued, discount)
    begun = _lowest_order(continued.groupBy("stem").agg(*(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES)), discount)

    # the discount takes all of a pair that no class has twice, or that tells too little
    contexts = pairs.groupBy("previous").agg(*(F.sum(c).alias(f"all_{c}") for c in CLASSES))
    share = {c: F.col(f"all_{c}") / (F.col("all_toxic") + F.col("all_ordinary")) for c in CLASSES}
    moved = {c: _moved(c, share[c], discount) for c in CLASSES}
    toxic, ordinary = (F.log((expected + over + 1) / (expected + 1)) for expected, over in moved.values())
    kept = (pairs.where(F.greatest(*CLASSES) > 1).join(contexts, "previous").where(F.abs(toxic - ordinary) >= least_ratio[1])
            .select("previous", "word", *(F.col(f"all_{c}") for c in CLASSES), *(F.greatest(moved[c][1], F.lit(0.0)).alias(f"kept_{c}") for c in CLASSES))
            .where("kept_toxic > 0 or kept_ordinary > 0"))
    kept = cut_lineage(kept, "toxicity-kept")
    left = kept.groupBy("previous").agg(*((1 - F.sum(f"kept_{c}") / F.greatest(F.first(f"all_{c}"), F.lit(1))).alias(f"left_{c}") for c in CLASSES))
    after = {c: F.col(f"kept_{c}") / F.greatest(f"all_{c}", F.lit(1)) + F.col(f"left_{c}") * F.col(f"p_{c}") for c in CLASSES}

    def ratio(toxic: Column, ordinary: Column) -> Column:
        return F.log(toxic / ordinary).alias("ratio")

    none, by_class = F.lit(0).cast("long"), ratio(F.col("p_toxic"), F.col("p_ordinary"))
    # the ratio of a word or stem, or 0 where it is too small to count
    large = F.when(F.abs(by_class) >= least_ratio[0], by_class).otherwise(0.0)
    telling_stems = begun.select("stem", large.alias("ratio")).where("ratio != 0")
    found = [
        kept.join(left, "previous").join(words.select("word", "p_toxic", "p_ordinary"), "word")
        .select(F.lit("pair").alias("kind"), "previous", "word", ratio(after["toxic"], after["ordinary"])),
        left.select(F.lit("backoff").alias("kind"), "previous", none.alias("word"), ratio(F.col("left_toxic"), F.col("left_ordinary"))),
        words.join(telling_stems.select("stem", F.lit(True).alias("begun")), "stem", "left")
        .select(F.lit("word").alias("kind"), none.alias("previous"), "word", large.alias("ratio"), "begun")
        .where("ratio != 0 or begun").drop("begun"),
        telling_stems.select(F.lit("stem").alias("kind"), none.alias("previous"), F.col("stem").alias("word"), "ratio"),
    ]
    return reduce(DataFrame.unionByName, found)


def _pair_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(previous * np.uint64(3) + word)


class Ratios:
    """Log-likelihood ratios by 64-bit key; 0 for other keys."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        self.keys = KeySet(keys)
        self.ratios = np.zeros(len(self.keys.keys))
        self.ratios[np.searchsorted(self.keys.keys, keys)] = ratios

    def of(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of each value, and whether it is a key."""
        out, known = np.zeros(len(values)), np.zeros(len(values), bool)
        at, which = self.keys.find(values)
        out[at], known[at] = self.ratios[which], True
        return out, known


def _by_kind(found: pa.Table) -> dict[str, Ratios]:
    kind = found["kind"].to_numpy()
    previous, word = (found[c].to_numpy().view(np.uint64) for c in ("previous", "word"))
    keys = {"pair": _pair_keys(previous, word), "backoff": previous, "word": word, "stem": word}
    return {k: Ratios(x[kind == k], found["ratio"].to_numpy()[kind == k]) for k, x in keys.items()}


def _evidence(docs: DataFrame, telling: dict[str, Ratios]) -> DataFrame:
    """doc_id, n_words and evidence: the mean log-likelihood ratio of a document's words."""
    shared = docs.sparkSession.sparkContext.broadcast(telling)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value
        for batch in batches:
            total, count = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets, ALPHANUMERIC, lower=True)
                before = _previous(words)
                pair, known = of["pair"].of(_pair_keys(before, words.hashes))
                word, seen = of["word"].of(words.hashes)
                word = np.where(seen, word, of["stem"].of(stems(words, STEM_CHARACTERS))[0])
                ratio = np.where(known, pair, of["backoff"].of(before)[0] + word)
                count[lo:hi] = words.counts
                total[lo:hi] = np.bincount(words.text_of_word(), ratio, hi - lo)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), pa.array(total / np.maximum(count, 1))],
                names=["doc_id", "n_words", "evidence"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, n_words long, evidence double")


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of P(y = 1 | x), with a weak pull to 0 that keeps separable cases finite."""
    if not len(x):
        return -math.log(9), 1.0
    scale = x.std() or 1.0
    design, beta = np.stack([np.ones(len(x)), x / scale], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), max(float(beta[1] / scale), 0.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, discount: float = DISCOUNT,
                    least_ratio: tuple[float, float] = LEAST_RATIO) -> DataFrame:
    """Score every document for toxicity.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1, others
    are ignored; 1 wins where a document has several labels).  Only labels
    outside the held-out third are read.  Returns one row per input row:
    doc_id, held_out, n_words and score, the probability of label 1.  A null
    or empty text scores as one without any telling expression, and without
    labels all documents score alike.
    """
    training = cut_lineage(training_labels(labels, training_rows), "toxicity-training")
    telling = _by_kind(telling_expressions(docs, training, discount, least_ratio).toArrow())
    scored = cut_lineage(_evidence(docs, telling), "toxicity-evidence")
    fit = scored.join(F.broadcast(training), "doc_id").select("evidence", "toxic").limit(2 * training_rows).toArrow()
    base, slope = _logistic(np.sqrt(np.maximum(fit["evidence"].to_numpy(), 0)), fit["toxic"].to_numpy())
    score = 1 / (1 + F.exp(-(F.lit(base) + slope * F.sqrt(F.greatest("evidence", F.lit(0.0))))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_words", score.alias("score"))


def cross_validate(docs: DataFrame, labels: DataFrame, settings: list[tuple[float, tuple[float, float]]], folds: int = 2) -> list[tuple[float, float, float]]:
    """Precision, recall and log loss of each (discount, least ratios), judged within the training labels.

    Labels of the held-out third are never read.  Each fold's documents are
    scored by a model of the other folds' labels, and counts at ``THRESHOLD``
    are summed over the folds.
    """
    known = cut_lineage(training_labels(labels).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds))), "toxicity-folds")
    labelled = cut_lineage(docs.select("doc_id", "text").join(known.select("doc_id"), "doc_id", "left_semi"), "toxicity-labelled")
    out = []
    for discount, least_ratio in settings:
        sums = np.zeros(5)
        for fold in range(folds):
            judged = toxicity_scores(labelled, known.where(F.col("fold") != fold), discount=discount, least_ratio=least_ratio).join(
                known.where(F.col("fold") == fold), "doc_id")
            toxic, found = F.col("toxic") == 1, F.col("score") >= THRESHOLD
            loss = -F.log(F.greatest(F.when(toxic, F.col("score")).otherwise(1 - F.col("score")), F.lit(1e-6)))
            sums += np.array(judged.agg(F.count_if(toxic & found), F.count_if(found), F.count_if(toxic), F.sum(loss), F.count("*")).first(), float)
        hit, given, toxic_rows, loss, rows = sums
        out.append((hit / max(given, 1), hit / max(toxic_rows, 1), loss / max(rows, 1)))
    return out


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and verdict for every document of the corpus."""
    found = toxicity_scores(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
