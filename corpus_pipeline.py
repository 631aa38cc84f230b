"""Turn raw documents into clean, encoded training text.

Run every stage with ``run(spark, root)``, where ``root`` is a folder with the
tables ``documents``, ``labels`` and ``benchmark``. Each stage's result is written to
the folder that ``spark.checkpoint.dir`` names before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm import decontamination, near_duplicates, piece_tokenizer, quality, queries, secret_scan
from crashlake.llm.storage import stored


def good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose text a classifier, learnt from the labels, finds good."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= queries.GOOD_SCORE).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that repeat passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask passwords, keys and tokens in texts; every document stays."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text; ``text`` becomes what the ids decode to."""
    done = piece_tokenizer.encode_texts(docs, queries.piece_model())
    return done.withColumn("text", F.col("decoded")).drop("decoded")


STAGES = [
    ("quality", good_texts),
    ("near duplicates", distinct_texts),
    ("decontamination", uncontaminated),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
