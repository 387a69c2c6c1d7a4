"""Group near-duplicate documents by min-max hashing.

A document is the set of its 5-word shingles.  Each permutation of the shingles
gives two values, the smallest and the largest hash, so half as many
permutations make a signature of the same length.  The signature is cut into
bands; documents that agree in a whole band share a bucket.

Documents with equal sets are compared once.  Within a bucket every document is
compared with the one that meets most others, on the full sets.  Documents still
apart from it are then compared with the one that meets most among themselves.
That settles nearly all documents.  Where a bucket still holds several groups,
the full sets of every two members of different groups are compared, block by
block, and only links leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.words import NOT_BLANK, Words, mix, split_words, text_slices
from tickerlens.operators.graph import connected_components
from tickerlens.session import cut_lineage

SHINGLE = 5
#: Two documents of similarity 0.75 share one of 40 bands of 6 values with a probability of 0.9996.
BANDS = 40
ROWS = 6
PERMUTATIONS = BANDS * ROWS // 2
LEAST_PERCENT = 75
#: How often the documents of a bucket are compared with a hub before the rest is compared in pairs.
ROUNDS = 2
#: About how many shingles of a bucket are compared together.
BLOCK_SHINGLES = 1 << 16


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (row, hash), sorted.  A shorter text is one shingle."""
    inside = np.flatnonzero(words.within(SHINGLE))
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    row = np.concatenate([words.text_of_word()[inside], short])
    value = np.concatenate([words.runs(SHINGLE)[inside], words.whole(words.bounds[short], words.bounds[short + 1])])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    odd = np.random.default_rng(11).integers(1, 1 << 62, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            row, value = _shingles(split_words(data, offsets, NOT_BLANK, lower=True))
            filled, start = np.unique(row, return_index=True)
            n = np.bincount(row, minlength=hi - lo)
            names, bands = np.zeros((2, hi - lo), np.uint64), np.zeros((len(filled), BANDS), np.uint64)
            if len(filled):
                names[0, filled] = np.add.reduceat(mix(value), start)
                names[1, filled] = np.add.reduceat(mix(value ^ odd[0]), start)
                for k, a in enumerate(odd):
                    order = value * a
                    for at, least in ((k, np.minimum), (k + PERMUTATIONS, np.maximum)):
                        bands[:, at // ROWS] = mix(bands[:, at // ROWS] + least.reduceat(order, start) + np.uint64(at))
            ends = np.concatenate([[0], np.cumsum(n > 0)]) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(lo, hi - lo), pa.array(n, pa.int64()), *(pa.array(x.view(np.int64)) for x in names),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.view(np.int64).ravel()))],
                names=["doc_id", "n_shingles", "h1", "h2", "bands"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            part, shared, total = batch.slice(lo, hi - lo), np.zeros(hi - lo, np.int64), np.zeros(hi - lo, np.int64)
            row, value = _shingles(split_words(data, offsets, NOT_BLANK, lower=True))
            for at, end, other, bounds in text_slices(part.column("hub_text")):
                hub_row, hub_value = _shingles(split_words(other, bounds, NOT_BLANK, lower=True))
                own = slice(*np.searchsorted(row, [at, end]))
                rows, values = np.concatenate([row[own], hub_row + at]), np.concatenate([value[own], hub_value])
                order = np.lexsort((values, rows))
                rows, values = rows[order], values[order]
                twice = (rows[1:] == rows[:-1]) & (values[1:] == values[:-1])
                shared += np.bincount(rows[1:][twice], minlength=hi - lo)
                total += np.bincount(rows, minlength=hi - lo)
            linked = 100 * shared >= LEAST_PERCENT * (total - shared)
            yield part.select(["a", "b"]).filter(pa.array(linked))


def _candidates(members: DataFrame) -> DataFrame:
    """Each document of a bucket with the bucket's hub, the one that meets most others."""
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = members.join(sizes, "band")
    busy = met.groupBy("doc_id").agg(F.sum("size").alias("met"))
    hubs = met.join(busy, "doc_id").groupBy("band").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("id"), "n_shingles")).alias("hub"))
    return members.join(hubs, "band").select("band", "doc_id", "n_shingles", (-F.col("hub.id")).alias("hub"), F.col("hub.n_shingles").alias("hub_size"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of each text."""
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            row, value = _shingles(split_words(data, offsets, NOT_BLANK, lower=True))
            ends = np.searchsorted(row, np.arange(hi - lo + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.view(np.int64)))],
                names=["doc_id", "shingles"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of two blocks that are in different groups."""
    for batch in batches:
        for row in range(batch.num_rows):
            sides = []
            for name in ("block", "other"):
                doc, group, sets = batch.column(name).slice(row, 1).flatten().flatten()
                sides.append((np.asarray(doc), np.asarray(group), np.asarray(sets.value_lengths()).astype(np.int64), np.asarray(sets.flatten()).view(np.uint64)))
            (doc, group, size, values), (other, other_group, other_size, other_values) = sides
            own_of, ends, a, b = np.repeat(np.arange(len(other)), other_size), np.cumsum(size), [], []
            for i, end in enumerate(ends):
                fits = (other_group != group[i]) & (100 * np.minimum(other_size, size[i]) >= LEAST_PERCENT * np.maximum(other_size, size[i]))
                if fits.any():
                    own, met = values[end - size[i]:end], fits[own_of]
                    looked = other_values[met]
                    same = own[np.minimum(np.searchsorted(own, looked), len(own) - 1)] == looked
                    shared = np.bincount(own_of[met][same], minlength=len(other))
                    linked = other[fits & (100 * shared >= LEAST_PERCENT * (other_size + size[i] - shared))]
                    a.append(np.full(len(linked), doc[i]))
                    b.append(linked)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _links_across(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between bucket members that are in different groups so far.

    Members of a bucket's largest group are compared only with members outside
    it.  A large bucket is spread over blocks, and each two blocks meet in a row
    of their own, so no task holds a whole bucket.
    """
    placed = members.join(groups.toDF("doc_id", "of"), "doc_id", "left").withColumn("of", F.coalesce("of", "doc_id"))
    shares = placed.groupBy("band", "of").agg(F.sum("n_shingles").alias("n"))
    mixed = (shares.groupBy("band").agg(F.max(F.struct("n", "of")).alias("most"), F.sum("n").alias("total"), F.count("*").alias("parts"))
             .where("parts > 1").select("band", "most", (F.col("total") - F.col("most.n")).alias("rest")))
    placed = cut_lineage(placed.join(mixed, "band").withColumn("largest", F.col("of") == F.col("most.of")), "mixed-buckets")
    blocks = F.ceil(F.when(F.col("largest"), F.col("most.n")).otherwise(F.col("rest")) / BLOCK_SHINGLES)
    sets = texts.join(placed.select("doc_id").distinct(), "doc_id").select("doc_id", "text").mapInArrow(_sets, "doc_id long, shingles array<long>")
    blocks = cut_lineage(placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), blocks)).join(sets, "doc_id").groupBy("band", "largest", "part")
                         .agg(F.collect_list(F.struct("doc_id", "of", "shingles")).alias("block")), "blocks")
    others = blocks.select("band", F.col("largest").alias("main"), F.col("part").alias("at"), F.col("block").alias("other"))
    met = blocks.where("not largest").join(others, "band").where("main or part <= at")
    return met.select("block", "other").mapInArrow(_compare_blocks, "a long, b long").distinct()


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are similar enough on their full sets."""
    return (pairs.join(texts.withColumnRenamed("doc_id", "b"), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("hub_text")), "a")
            .select("a", "b", "text", "hub_text").mapInArrow(_compare, "a long, b long"))


def _merge(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """Groups after adding links; a group stands for all links within it."""
    links = cut_lineage(links, "links")
    return connected_components(links if groups is None else links.unionByName(groups.toDF("b", "a")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.  Words
    are parted by ASCII white space and compared with A-Z lower-cased.  Returns
    one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, itself included) and kept (whether that is its own).  A
    null, empty or blank text has no shingles and links with nothing; one of
    fewer than five words is a single shingle.  Repeated rows are all kept or all
    dropped.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(docs.mapInArrow(_sign, "doc_id long, n_shingles long, h1 long, h2 long, bands array<long>"), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    copies = cut_lineage(filled.groupBy("h1", "h2").agg(F.min("doc_id").alias("first")), "equal-sets")
    members = (filled.join(copies.select(F.col("first").alias("doc_id"), "h1", "h2"), ["doc_id", "h1", "h2"])
               .select("doc_id", "n_shingles", F.explode("bands").alias("band")).distinct())
    met = cut_lineage(_candidates(members), "candidates")
    members = met.select("band", "doc_id", "n_shingles")
    texts = cut_lineage(docs.join(met.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    alike = F.least("n_shingles", "hub_size") * 100 >= LEAST_PERCENT * F.greatest("n_shingles", "hub_size")
    groups = None
    for left_rounds in reversed(range(ROUNDS)):
        pairs = met.where((F.col("doc_id") != F.col("hub")) & alike).select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
        groups = _merge(groups, _linked(pairs, texts))
        if left_rounds:
            own, hub = groups.toDF("doc_id", "own"), groups.toDF("hub", "of_hub")
            left = (met.where("doc_id <> hub").join(own, "doc_id", "left").join(hub, "hub", "left")
                    .where(~F.coalesce("own", "doc_id").eqNullSafe(F.coalesce("of_hub", "hub"))).select("band", "doc_id", "n_shingles"))
            met = cut_lineage(_candidates(left), "candidates")
    groups = _merge(groups, _links_across(members, groups, texts))
    groups = groups.toDF("first", "component")
    known = copies.join(groups, "first", "left").select("h1", "h2", F.coalesce("component", "first").alias("component"))
    out = signed.select("doc_id", "n_shingles", "h1", "h2").join(known, ["h1", "h2"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents of the corpus."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
