"""Continuous ingestion of crash rows as release files land.

The stream appends every arriving row to a candidates table in the workspace,
one folder per micro-batch named by its batch id.  Structured Streaming's checkpoint replays an interrupted batch
with the same id and data, and the batch folder is overwritten, so a restart
neither loses nor repeats rows.

The consolidated crash table and the severity mart are functions of the
candidates and the current listing: release resolution is applied when they
are read, so rows whose year a later release takes over are withdrawn, and a
repeated report id keeps the first row in read order whatever the arrival
order. Rows may arrive before the listing names their file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlake.operators.consolidate import consolidate_crash
from crashlake.operators.marts import mart_crash_severity_trends, ordered
from crashlake.operators.releases import resolve_releases
from crashlake.operators.staging import stg_crash
from crashlake.schemas import CRASH, SPECS
from crashlake.sources.landing import Landing, read_release_rows
from crashlake.sources.store import Workspace

log = logging.getLogger(__name__)

CANDIDATES = "crash_candidates"
SEVERITY_MART = "mart_crash_severity_trends"
# A batch takes up to so much of the files that wait, since each batch costs seconds and one file keeps only a core or two busy.
BATCH_BYTES = 1 << 30


def arriving_rows(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The rows of Parquet files as they arrive in a folder, in batches of ``BATCH_BYTES`` or of so many files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(spark.read.parquet(source_dir).schema).option(*limit).parquet(source_dir)


def current_crash(store: Workspace, release_files: DataFrame) -> DataFrame:
    """The consolidated crash table over every row that has arrived so far."""
    candidates = store.spark.read.parquet(store.path(CANDIDATES))
    return consolidate_crash(candidates, resolve_releases(release_files, warn=False))


def start_crash_stream(
    spark: SparkSession,
    source_dir: str,
    landing: Landing,
    store: Workspace,
    checkpoint_dir: str,
    maintain_mart: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files of landed crash rows arriving in ``source_dir``.

    With ``maintain_mart`` the severity mart is rebuilt after every batch
    from the current consolidated crashes and stored in the workspace; the
    listing of ``landing`` is read afresh each time.
    """
    stream = arriving_rows(spark, source_dir, files_per_batch)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = read_release_rows(batch, SPECS[CRASH])
        rows.write.mode("overwrite").parquet(f"{store.path(CANDIDATES)}/batch={batch_id}")
        if maintain_mart:
            mart = mart_crash_severity_trends(stg_crash(current_crash(store, landing.release_files())))
            store.save(ordered(mart, SEVERITY_MART), SEVERITY_MART)
        log.info("crash stream batch %d applied", batch_id)

    return stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir).start()
