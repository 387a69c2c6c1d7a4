"""Find near-duplicate embeddings by Euclidean p-stable hashing.

Each of several tables projects the normalised vectors on random directions and
cuts the projections into steps; vectors with equal steps share a bucket.  Near
vectors meet in some table almost surely, far ones rarely.  Within a bucket the
exact cosine decides.  A pair that meets in several tables counts in the first.

Equal vectors are compared once, with their number as weight.  A large bucket
is cut into blocks, and each pair of blocks is a piece of work of its own.
Links are counted and merged where they are found, never listed pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.graph import connected_components
from tickerlens.session import cut_lineage

#: At the threshold of 0.98, two vectors lie 0.2 apart and share one of 20 buckets with
#: a probability of 0.998; unrelated ones share a given bucket once in 50,000 times.
TABLES = 20
PROJECTIONS = 12
STEP = 1.6
BLOCK = 512
SEED = 7


def _buckets(vectors: np.ndarray) -> np.ndarray:
    """A bucket of each table for every row of normalised vectors, as 32-bit hashes."""
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    offset = random.uniform(0, STEP, TABLES * PROJECTIONS)
    steps = np.floor((vectors @ directions + offset) / STEP).astype(np.int64).astype(np.uint64)
    weights = random.integers(1, 1 << 62, PROJECTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = (steps.reshape(len(vectors), TABLES, PROJECTIONS) * weights).sum(2, dtype=np.uint64)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = batch.column("embedding").value_lengths().to_numpy()
        for width in np.unique(size):
            part = batch.filter(pa.array(size == width))
            vectors = _matrix(part.column("embedding"), width).astype(np.float64)
            buckets = _buckets(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * TABLES, pa.int32()), pa.array(buckets.ravel()))],
                names=[*part.schema.names, "buckets"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows with equal keys together; the rows come sorted by them."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> tuple[list[pa.RecordBatch], pa.RecordBatch]:
        rows = table.combine_chunks().to_batches()[0]
        changed = np.zeros(len(rows) - 1, bool)
        for k in keys:
            values = rows.column(k).to_numpy(zero_copy_only=False)
            changed |= values[1:] != values[:-1]
        ends = [0, *(np.flatnonzero(changed) + 1), len(rows)]
        parts = [rows.slice(a, b - a) for a, b in zip(ends[:-1], ends[1:])]
        return parts[:-1], parts[-1]

    for batch in batches:
        if len(batch):
            whole, last = cut(pa.Table.from_batches([*held, batch]))
            yield from whole
            held = [last]
    yield from held


def _link(least: float):
    """Compare the members of each bucket, or of two of its blocks."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for run in _runs(batches, ["label", "width", "tab", "bucket", "first", "second"]):
            if len(run) < 2:
                continue
            vectors = _matrix(run.column("embedding"), run.column("width")[0].as_py()).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            near = vectors @ vectors.T >= least
            np.fill_diagonal(near, False)
            if run.column("first")[0] != run.column("second")[0]:
                block = run.column("block").to_numpy()
                near &= block[:, None] != block
            buckets = _matrix(run.column("buckets"), TABLES)
            for t in range(run.column("tab")[0].as_py()):
                near &= buckets[:, t, None] != buckets[:, t]
            linked = np.flatnonzero(near.any(1))
            if not len(linked):
                continue
            near, ids = near[np.ix_(linked, linked)], run.column("id").to_numpy()[linked]
            group, before = ids, None
            while before is None or (group != before).any():
                before = group
                group = np.minimum(group, np.where(near, group, ids.max()).min(1))
            found.append((ids, near @ run.column("copies").to_numpy()[linked], group))
            if len(found) >= 1000:
                yield _links(found)
                found = []
        if found:
            yield _links(found)
    return link


def _links(found: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], names=["id", "links", "group"])


def near_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    ``embeddings`` has vec_id (an integer), embedding and label; other columns
    are ignored.  Returns one row per input row: vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable by links, itself
    included) and kept (whether that is the vector itself).  A vector that is
    null, empty or all zeros or has null or non-finite parts, and one without a
    label or id, links with nothing.  Vectors of different length do not compare.
    """
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    # two hashes name a vector, so that copies can be counted without moving vectors
    names = rows.select("vec_id", "usable", F.when(F.col("usable"), F.xxhash64("label", "embedding")).alias("h1"),
                        F.when(F.col("usable"), F.xxhash64("embedding", F.lit(SEED), "label")).alias("h2"))
    copies = cut_lineage(names.where("usable").groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-copies")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    single = (rows.where("usable").dropDuplicates(["vec_id"]).join(copies.withColumnRenamed("id", "vec_id"), "vec_id")
              .select(F.col("vec_id").alias("id"), F.xxhash64("label").alias("label"), F.size("embedding").alias("width"), "embedding", "copies"))
    hashed = cut_lineage(single.mapInArrow(
        _hash_rows, f"id long, label long, width int, embedding {kinds['embedding']}, copies long, buckets array<int>"), "vector-buckets")
    key = ["label", "width", "tab", "bucket"]
    members = hashed.select("id", "label", "width", F.posexplode("buckets").alias("tab", "bucket"))
    shared = members.groupBy(key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count")
    placed = members.join(shared, key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # each block meets every block of its bucket once, itself included
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "tab", "bucket", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    work = [*key, "first", "second"]
    found = cut_lineage(placed.join(hashed, "id").repartition(*work).sortWithinPartitions(*work).mapInArrow(
        _link(least), "id long, links long, group long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("group").alias("b")))
    known = copies.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return names.join(known, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all stored embeddings."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
