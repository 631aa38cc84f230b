"""The corpus operators applied to a folder of tables, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm import context_tree, decontamination, licences, mixing, near_duplicates, piece_tokenizer, quality, repeated_passages, secret_scan, url_rules, vector_links, whitening
from crashlake.llm.storage import stored

#: Verdict, host and path of the written URL rules.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Weights of the sources of a mix, in the order of their names and from the start again.
SOURCE_WEIGHTS = (5, 2, 1)

#: From this score on, a text counts as good.
GOOD_SCORE = 0.3
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_RULES)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, as counts and digests."""
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")

    def line(kept: Column) -> Column:
        return F.array_join(F.transform(kept, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter(spans, lambda x: x["rank"] < len(secret_scan.BASE_RULES))
    return secret_scan.find_secrets(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(line(base), 256).alias("base_sha256"), line(spans).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def remainder(doc_id: Column, parts: int) -> Column:
    """The part that a document falls in when its id, as text, deals all into ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def quality_model(spark: SparkSession, root: str) -> quality.QualityModel:
    """The model learnt from the labels outside the held-out fifth."""
    labels = _table(spark, root, "labels").where(remainder(F.col("doc_id"), 5) != 0)
    return quality.fit_quality(_table(spark, root, "documents"), labels)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good the text of every document is."""
    scored = quality.score_quality(_table(spark, root, "documents").select("doc_id", "text"), quality_model(spark, root))
    return scored.select(
        "doc_id", F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they stand for."""
    done = piece_tokenizer.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), piece_model())
    return done.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = decontamination.benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that every document has notices of."""
    docs = _table(spark, root, "documents")
    return licences.document_licences(docs, licences.fit_licences(docs))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal embedding vectors."""
    return vector_links.vector_links(_table(spark, root, "embeddings"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document's text is, by a model of six sevenths of them."""
    found = context_tree.score_texts(_table(spark, root, "documents"), remainder(F.col("doc_id"), 7) != 2)
    return found.withColumn("held_out", F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False)))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    found = repeated_passages.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = _table(spark, root, "documents")
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(SOURCE_WEIGHTS) + 1
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place).alias("weight"))
    return mixing.mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken", "source", "passes")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The place of every embedding vector on the eight components of most variance.

    Entries are first scaled to whole numbers; those of 2**40 or more count as not finite. ``deviation`` is
    exact, and null where it exceeds a long. A component without variance has null places.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.when(F.abs(c) < 2.0**40, F.floor(1024 * c) + 100000))
    rows = stored(whitening.usable_vectors(_table(spark, root, "embeddings").select("vec_id", scaled.alias("x")), "x"), "scaled")
    fitted = whitening.fit_whitening(rows, "x")
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = rows.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total"))
    total = F.array(*(F.lit(x.total).cast("decimal(38,0)") for x in sorted(sums.collect())))
    apart = F.zip_with("x", total, lambda x, s: F.try_subtract((F.lit(fitted.n) * x.cast("decimal(19,0)")).cast("decimal(38,0)"), s).cast("decimal(38,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: F.try_add(total, F.try_multiply(x, x).cast("decimal(38,0)")).cast("decimal(38,0)"))
    placed = whitening.whiten(rows.withColumn("deviation", squares.try_cast("long")), "x", fitted)
    explained = F.array(*(F.lit(float(x)) for x in fitted.explained))
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        F.nanvl("value", F.lit(None)).alias("whitened"), F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )
