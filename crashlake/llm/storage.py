"""Intermediate tables in the folder that all executors share.

A written table survives the loss of the executors that made it and cuts the
lineage of what reads it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A session without that setting, as in tests on one machine, gets a new
    temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` under a new path in the shared folder and read it back."""
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def literal_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A short constant table that needs no Python on the executors."""
    structs = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row, strict=True))) for row in rows))
    return spark.range(1).select(F.inline(structs))
