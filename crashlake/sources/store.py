"""Stored tables in a shared folder: raw, mart and quarantine layers.

A :class:`Workspace` is a folder on storage every executor can reach (HDFS,
object storage, or a shared mount).  Tables are written as Parquet with
``mode("overwrite")`` so a rerun replaces, never appends, and are read back
so later steps start from the stored data instead of recomputing lineage.

Workspaces default to a fresh folder under the session's
``spark.checkpoint.dir``; the library never deletes folders it did not create
in the same run.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a new temporary folder; on a
    cluster there is no such default, since executors could not reach it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="crashlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for stored tables"
        )
    return root.rstrip("/")


class Workspace:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Workspace":
        """A new, empty workspace under the shared folder, unique to this run."""
        return cls(spark, f"{shared_root(spark)}/crashlake/{name}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        log.info("stored table %s at %s", name, self.path(name))
        # Without rows there are no folders by column, and so no file to take the schema from.
        return self.spark.read.schema(df.schema).parquet(self.path(name)) if partition_by else self.load(name)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")))
