"""Find secrets in documents and tell live ones from copied examples.

Patterns find the candidates.  Their hashes are counted over the whole corpus
by the owners and repositories they occur in: a value that many owners carry
is an example that was copied around, one that a single owner carries looks
like a live credential.  Long opaque strings that no pattern names count as
secrets only if they belong to one owner.

Everything is built-in Spark expressions.  Only the lengths and hashes of
candidates are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.session import cut_lineage

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+"

#: Kind: pattern, group that holds the secret, fewest characters of it.  Order breaks ties of position.
KINDS = {"assign": (ASSIGN, 2, 8), "access": (ACCESS, 0, 16), "hex": (HEX, 0, 32), "opaque": (OPAQUE, 0, 24)}
NAMED = ("assign", "access", "hex")
#: From so many owners on, a value is a copied example.
COPIED_OWNERS = 3


def _candidates(kind: str) -> Column:
    """All matches of a kind as (kind, n, gap before the match, size, size and hash of the value).

    Java finds the same matches when it splits a text as when it extracts them,
    so the gaps and matches in turn make up the text.
    """
    pattern, group, _ = KINDS[kind]
    parts = F.arrays_zip(F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"))
    found = F.transform(parts, lambda p, n: F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"), n.alias("n"), p["gap"].alias("gap"), F.length(p["match"]).alias("size"),
        F.length(p["value"]).alias("value_size"), F.sha2(p["value"], 256).alias("value"),
        (p["value"].rlike("[0-9]") & p["value"].rlike("[a-z]") & p["value"].rlike("[A-Z]")).alias("mixed")))
    return F.when(F.col("text").rlike(pattern), F.filter(found, lambda c: c["size"].isNotNull()))


def secret_spans(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Every document's secrets with their positions and how widely each value is copied.

    ``docs`` has doc_id, text and the two named columns; others are ignored.
    Returns one row per input row: doc_id and secrets, an array ordered by
    start and then kind of (start, kind, name, end, owners, repositories,
    standing).  Positions count characters from 0, the end is exclusive.
    Standing is ``live`` for a value of one owner, ``copied`` from
    ``COPIED_OWNERS`` owners on, else ``shared``.  A null owner counts as one
    unknown owner.  A null or empty text has no secrets.  Repeated rows get the
    same result each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"))
    rows = rows.select("doc_id", F.xxhash64("text", "owner", "repository").alias("row"), "owner", "repository",
                       F.flatten(F.array_compact(F.array(*map(_candidates, KINDS)))).alias("found"))
    rows = cut_lineage(rows, "secret-candidates")
    each = (rows.where(F.size("found") > 0).dropDuplicates(["doc_id", "row"])
            .select("doc_id", "row", "owner", "repository", F.explode("found").alias("c")).select("*", "c.*"))
    so_far = Window.partitionBy("doc_id", "row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    least = F.element_at(F.array(*(F.lit(size) for _, _, size in KINDS.values())), F.col("kind") + 1)
    each = each.withColumn("end", end).where((F.col("value_size") >= least) & (
        F.col("mixed") | (F.col("kind") != list(KINDS).index("opaque"))))
    # distinct owners first, so that a value copied into a third of all rows is one row per owner
    spread = (each.groupBy("value", "owner").agg(F.count_distinct("repository").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    standing = F.when(F.col("owners") == 1, "live").when(F.col("owners") >= COPIED_OWNERS, "copied").otherwise("shared")
    kept = (each.join(spread, "value").where((F.col("kind") != list(KINDS).index("opaque")) | (F.col("owners") == 1))
            .groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(F.struct(
                (F.col("end") - F.col("size")).alias("start"), "kind", name.alias("name"), "end", "owners", "repositories",
                standing.alias("standing")))).alias("secrets")))
    out = rows.select(F.col("doc_id").alias("id"), F.col("row").alias("of"))
    return out.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("row")), "left").select(
        F.col("id").alias("doc_id"), F.coalesce("secrets", F.array().cast(kept.schema["secrets"].dataType)).alias("secrets"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document of the corpus.

    ``spans`` lists all secrets as kind:start:end; ``base_sha256`` is the
    SHA-256 of the same list without opaque strings.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    of = lambda *names: F.filter("secrets", lambda s: s["name"].isin(*names))
    standing = lambda what: F.size(F.filter("secrets", lambda s: s["standing"] == what)).cast("long")
    return secret_spans(docs).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in NAMED),
        F.sha2(_listed(of(*NAMED)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        standing("live").alias("n_live"), standing("copied").alias("n_copied"))


def redact_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """The same rows with each secret in ``text`` replaced by its kind in brackets.

    Takes and returns all columns of ``docs``.  Secrets that overlap become one
    placeholder.  Documents without secrets keep their text as it is.
    """
    found = secret_spans(docs, owner, repository).where(F.size("secrets") > 0).dropDuplicates(["doc_id"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("secrets").alias("_secrets"))

    def mask(done: Column, secret: Column) -> Column:
        fresh = secret["start"] >= done["at"]
        gap = F.substring("text", done["at"] + 1, secret["start"] - done["at"])
        return F.struct(F.greatest(done["at"], secret["end"]).cast("long").alias("at"),
                        F.when(fresh, F.concat(done["out"], gap, F.lit("["), secret["name"], F.lit("]"))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("_secrets", start, mask, lambda done: F.concat(
        done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked)
    return docs.join(found, F.col("doc_id") == F.col("_id"), "left").select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))
