"""Phrases whose words occur together more often than their parts suggest.

Phrases are counted in a trie over word ids with hash tables as leaves.  A
word more frequent than one container may hold is burst: its phrases hang one
level deeper, by their next word.  All tasks know these words, so they cut the
trie alike.  A task that has gathered enough phrases spills its containers,
each as a run sorted by path; the runs of one container meet in one partition
and are merged there.  Since every occurrence goes in once, with up to four
words, counts of shorter phrases are sums over the paths they begin.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.words import mix, split_words, text_slices
from tickerlens.session import cut_lineage

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
NO_LANGUAGE = "und"
#: Occurrences that one container should hold, and phrases a task gathers before it spills.
CONTAINER_WORDS = 500_000
HELD_PHRASES = 500_000
SLICE_BYTES = 8 << 20
#: Parts in which each language's best phrases are found before they are ranked together.
RANK_PARTS = 64

#: Bytes that end a piece: . , ; : ! ? and the line breaks; blank and tab only part words.
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD_BYTES = ~BREAKS
WORD_BYTES[list(b" \t")] = False
WORD = re.compile(rb"[^ \t.,;:!?\n-\r]+")


def _by_language(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Slices of the texts of one language."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            for _, _, data, offsets in text_slices(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"), size):
                yield lang, data, offsets


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each word by lang: lang, id (a 64-bit hash), word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data, offsets in _by_language(batches, SLICE_BYTES):
            raw, found = data.tobytes().lower(), Counter()
            for a, b in zip(offsets[:-1], offsets[1:]):
                found.update(WORD.findall(raw, a, b))
            ids = split_words(np.frombuffer(b" ".join(found), np.uint8), np.array([0, sum(map(len, found)) + max(len(found) - 1, 0)]), WORD_BYTES, lower=False).hashes
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(ids.view(np.int64)),
                                              pa.array([*found], pa.binary()).cast(pa.string()), pa.array([*found.values()], pa.int64())],
                                             names=["lang", "id", "word", "n"])

    return docs.mapInArrow(count, "lang string, id long, word string, n long").groupBy("lang", "id").agg(
        F.min("word").alias("word"), F.sum("n").alias("n"))


class PhraseTrie:
    """Phrase counts of one language, in containers below the burst words."""

    def __init__(self, burst: np.ndarray, containers: int):
        self.burst, self.count = burst, containers
        self.tables: dict[int, Counter] = defaultdict(Counter)
        #: Words in order of their numbers; 0 stands for the end of a phrase.
        self.numbers: dict[int, int] = {0: 0}

    def __len__(self) -> int:
        return sum(map(len, self.tables.values()))

    def _container(self, paths: np.ndarray) -> np.ndarray:
        """Which container each path of word ids belongs to: by its words up to the first that isn't burst."""
        at, deeper = paths[:, 0], np.isin(paths[:, 0], self.burst)
        for k in range(1, paths.shape[1]):
            at = np.where(deeper, mix(at + paths[:, k]), at)
            deeper = deeper & np.isin(paths[:, k], self.burst)
        return mix(at) % np.uint64(self.count)

    def add(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Count what begins at each word of some texts: its next words within the piece, four in all."""
        words = split_words(data, offsets, WORD_BYTES, lower=True)
        piece = np.cumsum(np.append(False, BREAKS[data]))[words.start] + words.text_of_word()
        paths = np.zeros((len(piece), MAX_WORDS), np.uint64)
        paths[:, 0] = words.hashes
        for k in range(1, min(MAX_WORDS, len(piece))):
            paths[:-k, k] = np.where(piece[k:] == piece[:-k], words.hashes[k:], 0)
        paths = paths[paths[:, 1] > 0]
        container = self._container(paths)
        order = np.argsort(container, kind="stable")
        ids, at = np.unique(paths[order], return_inverse=True)
        numbers = np.array([self.numbers.setdefault(i, len(self.numbers)) for i in ids.tolist()], np.uint32)
        keys = numbers[at].reshape(-1, MAX_WORDS).view(f"V{4 * MAX_WORDS}").ravel().tolist()
        which, first = np.unique(container[order], return_index=True)
        for c, a, b in zip(which.tolist(), first, [*first[1:], len(keys)]):
            self.tables[c].update(keys[a:b])

    def spill(self) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Empty all containers: number, its word ids, and the sorted paths (places among these) with their counts."""
        ids = np.array([*self.numbers], np.uint64)
        for c, table in self.tables.items():
            used, at = np.unique(ids[np.frombuffer(b"".join(table), np.uint32)], return_inverse=True)
            paths, counts = merged(at.reshape(-1, MAX_WORDS), np.fromiter(table.values(), np.int64, len(table)))
            yield c, used.tobytes(), paths.astype(np.uint32).tobytes(), counts.tobytes()
        self.__init__(self.burst, self.count)


def merged(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in order, with the sums of their counts."""
    order = np.lexsort(paths.T[::-1])
    paths, counts = paths[order], counts[order]
    first = np.flatnonzero(np.append(True, (paths[1:] != paths[:-1]).any(1))[:len(paths)])
    return paths[first], np.add.reduceat(counts, first) if len(first) else counts


def _merge_runs(burst: dict[str, np.ndarray], least: int) -> Callable[[pa.Table], pa.Table]:
    """Merge the runs of one container and count all phrases in it."""
    def merge(runs: pa.Table) -> pa.Table:
        lang = runs.column("lang")[0].as_py()
        used = [np.frombuffer(b, np.uint64) for b in runs.column("ids").to_pylist()]
        ids, at = np.unique(np.concatenate(used), return_inverse=True)
        start = np.cumsum([0, *map(len, used)])
        paths = np.concatenate([at[s + np.frombuffer(b, np.uint32)] for s, b in zip(start, runs.column("paths").to_pylist())])
        paths, counts = merged(paths.reshape(-1, MAX_WORDS), np.concatenate([np.frombuffer(b, np.int64) for b in runs.column("counts").to_pylist()]))
        # phrases of burst words only go on in other containers, so their counts are parts of a sum
        shared = np.isin(ids, burst.get(lang, []))[paths]
        phrases, found = [], []
        for k in range(2, MAX_WORDS + 1):
            long = ids[paths[:, k - 1]] > 0
            heads, n = paths[long, :k], counts[long]
            first = np.flatnonzero(np.append(True, (heads[1:] != heads[:-1]).any(1))[:len(heads)])
            total = np.add.reduceat(n, first) if len(first) else n
            kept = (total >= least) | shared[long, :k].all(1)[first]
            phrases += ids[heads[first[kept]]].view(np.int64).tolist()
            found.append(total[kept])
        return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "words": pa.array(phrases, pa.list_(pa.int64())),
                         "n": np.concatenate(found)})

    return merge


def phrase_counts(docs: DataFrame, words: DataFrame, least: int = MIN_COUNT, container_words: int = CONTAINER_WORDS,
                  held_phrases: int = HELD_PHRASES) -> DataFrame:
    """Phrases of two to four words with ``least`` or more occurrences: lang, words (their ids) and n."""
    containers = {r.lang: r.n // container_words + 1 for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    # at most one burst word in container_words occurrences, 8 bytes each
    burst = {r.lang: np.array(r.ids, np.int64).view(np.uint64) for r in
             words.where(F.col("n") > container_words).groupBy("lang").agg(F.collect_list("id").alias("ids")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((containers, burst))

    def runs(tries: dict[str, PhraseTrie]) -> Iterator[pa.RecordBatch]:
        for lang, trie in tries.items():
            for run in trie.spill():
                yield pa.RecordBatch.from_pylist([dict(zip(("lang", "container", "ids", "paths", "counts"), (lang, *run)))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        containers, burst = shared.value
        tries: dict[str, PhraseTrie] = {}
        for lang, data, offsets in _by_language(batches, 1 << 20):
            if lang not in tries:
                tries[lang] = PhraseTrie(burst.get(lang, np.zeros(0, np.uint64)), containers.get(lang, 1))
            tries[lang].add(data, offsets)
            if sum(map(len, tries.values())) > held_phrases:
                yield from runs(tries)
        yield from runs(tries)

    spilled = docs.mapInArrow(gather, "lang string, container long, ids binary, paths binary, counts binary")
    merge = lambda table: _merge_runs(shared.value[1], least)(table)
    return (spilled.groupBy("lang", "container").applyInArrow(merge, "lang string, words array<long>, n long")
            .groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def cut_score(both: Column, left: Column, right: Column) -> Column:
    """Millionths of twice the phrase's count in the sum of its parts' counts, rounded down, without overflow."""
    return F.call_function("div", both.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), left.cast("decimal(20,0)") + right.cast("decimal(20,0)"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: lang, words, a, l, r and score."""
    size = F.size("words")
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    part = lambda side, name: counts.select("lang", F.col("words").alias(side), F.col("n").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    least = F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words", "a").agg(least).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _contained(phrases: DataFrame) -> DataFrame:
    """Phrases inside longer ones, with the count of the most frequent of those: lang, words and longest."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda at: F.slice("words", at, k))))
    return phrases.where(size > 2).select("lang", "n", F.explode(inner).alias("words")).groupBy("lang", "words").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP, container_words: int = CONTAINER_WORDS,
                 held_phrases: int = HELD_PHRASES) -> DataFrame:
    """The phrases of each language that hold together best.

    ``docs`` has text and lang (null counts as ``und``); other columns are
    ignored.  Texts are cut into pieces at . , ; : ! ? and line breaks, A-Z
    lower-cased; null and empty texts have no words.  A phrase has two to four
    words of one piece and ``least`` or more occurrences.  Cut in two, it scores
    twice its count by the sum of its parts' counts; its lowest cut counts.
    Phrases that mostly (in four of five cases) stand in one longer phrase go.

    Returns the ``top`` of each language: lang, rank, phrase, a (occurrences),
    l and r (those of the parts), n (words of the language) and score (in
    millionths).  Ties go to the more frequent, then to the first by bytes.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = cut_lineage(word_counts(docs), "language-words")
    phrases = cut_lineage(phrase_counts(docs, words, least, container_words, held_phrases), "phrases")
    frequent = words.where(F.col("n") >= least)
    scored = _scored(phrases, phrases.unionByName(frequent.select("lang", F.array("id").alias("words"), "n")))
    alone = scored.join(_contained(phrases), ["lang", "words"], "left").where("longer is null or longer * 5 < a * 4").drop("longer")
    spelled = (alone.select("*", F.posexplode("words").alias("at", "id")).join(frequent.select("lang", "id", "word"), ["lang", "id"])
               .groupBy("lang", "words", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .withColumn("phrase", F.array_join(F.transform("spelled", lambda w: w["word"]), " ")))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(RANK_PARTS))).orderBy(*best)
    few = spelled.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of each language in the corpus."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
