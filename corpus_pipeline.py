"""Prepare a document corpus for language-model training, stage by stage.

Toxic documents, near duplicates and documents with benchmark passages go,
secrets are masked, and what is left becomes piece ids.  Each stage reads what
the one before it wrote.  Documents without an id are treated like all others,
each by itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import decontamination, near_duplicates, pieces, secrets, toxicity
from tickerlens.session import work_path


def _each_row_known(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let a stage that joins on doc_id see an id of its own in each row without one.

    ``docs`` must be a stored table, whose rows keep their numbers when it is
    read again.  Such ids count down from the largest one, so these rows come last.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        last = F.lit((1 << 63) - 1) - F.monotonically_increasing_id()
        own = docs.withColumn("had_id", F.col("doc_id").isNotNull()).withColumn(
            "doc_id", F.coalesce("doc_id", last.cast(docs.schema["doc_id"].dataType)))
        return stage(spark, own, base_dir).withColumn("doc_id", F.when(F.col("had_id"), F.col("doc_id"))).select(*docs.columns)

    return run_stage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


@_each_row_known
def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scores = toxicity.toxicity_scores(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return _without(docs, scores.where(F.col("score") >= toxicity.THRESHOLD))


@_each_row_known
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).where(~F.col("kept")))


@_each_row_known
def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that don't give away benchmark items."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


@_each_row_known
def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets replaced by placeholders and n_chars counted anew."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    coded = pieces.encode_and_decode(docs, pieces.default_vocabulary())
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the documents under ``base_dir`` through all stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
