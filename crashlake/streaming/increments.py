"""Keep the severity mart current from what each stream batch changes.

Spark's state store holds the row that counts for each report id, many ids to an entry. When an arriving row takes its
place, the old crash goes out with sign -1 and the new one comes in with sign 1. The signed crashes of a batch are added to
totals by year and severity, which also count the values that are not null, so a total can become null
again and a group can disappear. No batch reads earlier crashes.

The totals of a batch are stored under its id and start from those of the batch before. A batch that is
replayed after a stop therefore writes the same totals once more.
"""

from __future__ import annotations

import json
import logging
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from crashlake.functions.numbers import lenient_int, rate
from crashlake.functions.text import yes_flag
from crashlake.operators.consolidate import FILE_RANK, keep_owned_years, row_year, with_read_order
from crashlake.operators.marts import OUTCOMES, ordered
from crashlake.operators.releases import Releases, resolve_releases
from crashlake.schemas import CRASH, ROW_NO, SPECS
from crashlake.sources.landing import read_release_rows
from crashlake.sources.store import Workspace
from crashlake.streaming.landed import arriving_rows

log = logging.getLogger(__name__)

MART = "mart_crash_severity_trends"
# Report ids are dealt over so many entries of the state store, since each entry that a batch touches costs a call of a
# Python function. A checkpoint holds entries of one number only.
STATE_ENTRIES = 1 << 13
_RAW = dict(zip(OUTCOMES, ("total_fats", "total_si", "total_mi", "total_cas")))
_CRASH = "crash_year int, csef_severity string, dui_crashes int, drug_crashes int, unreadable int, " + ", ".join(f"{o} int" for o in OUTCOMES)
_GROUP = ("crash_year", "csef_severity")
_COUNTS = ("total_crashes", "dui_crashes", "drug_crashes", "unreadable", *OUTCOMES, *(f"{o}_known" for o in OUTCOMES))


def crash_claims(rows: DataFrame, releases: Releases) -> DataFrame:
    """Rows that may count for their report id: their place in read order, and as JSON what the mart needs of them."""
    owned = with_read_order(keep_owned_years(read_release_rows(rows, SPECS[CRASH], drop_empty=False), releases), releases, CRASH)
    values = {o: lenient_int(raw) for o, raw in _RAW.items()}
    bad = sum((F.when(F.col(_RAW[o]).isNotNull() & v.isNull(), 1).otherwise(0) for o, v in values.items()), F.lit(0))
    crash = F.struct(
        row_year("year").alias("crash_year"), "csef_severity", yes_flag("dui_involved").cast("int").alias("dui_crashes"),
        yes_flag("drugs_involved").cast("int").alias("drug_crashes"), bad.alias("unreadable"), *(v.alias(o) for o, v in values.items()))
    return owned.where("report_id is not null").select("report_id", F.col(FILE_RANK).alias("file_rank"), ROW_NO, F.to_json(crash).alias("crash"))


def _take_over(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the first row of each report id in read order; give out what that changes."""
    first = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    changes = []
    for frame in frames:
        for report_id, *row in zip(frame["report_id"], frame["file_rank"].tolist(), frame[ROW_NO].tolist(), frame["crash"]):
            old = first.get(report_id)
            if old is None or row[:2] < old[:2]:
                first[report_id] = row
                changes += [(1, row[2]), *([(-1, old[2])] if old else [])]
    if changes:
        state.update((zlib.compress(json.dumps(first).encode(), 1),))
        yield pd.DataFrame(changes, columns=["sign", "crash"])


def add_changes(totals: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Totals by year and severity after signed crashes (``sign`` and ``crash``) are added to them."""
    crashes = changes.select("sign", F.from_json("crash", _CRASH).alias("c")).select("sign", "c.*").where("crash_year is not null and csef_severity is not null")
    added = [F.col("sign").alias("total_crashes"), *(F.col("sign") * F.coalesce(c, F.lit(0)) for c in ("dui_crashes", "drug_crashes", "unreadable", *OUTCOMES)),
             *(F.when(F.col(o).isNotNull(), F.col("sign")).otherwise(0) for o in OUTCOMES)]
    moved = crashes.select(*_GROUP, *(c.cast("long").alias(name) for c, name in zip(added, _COUNTS, strict=True)))
    both = moved if totals is None else totals.select(*_GROUP, *_COUNTS).unionByName(moved)
    return both.groupBy(*_GROUP).agg(*(F.sum(name).alias(name) for name in _COUNTS)).where("total_crashes > 0")


def severity_mart(totals: DataFrame) -> DataFrame:
    """The severity mart that the totals stand for: a total without any known value is null."""
    return totals.select(
        *_GROUP, "total_crashes", *(F.when(F.col(f"{o}_known") > 0, F.col(o)).alias(o) for o in OUTCOMES), "dui_crashes", "drug_crashes",
        rate("dui_crashes", "total_crashes", 2).alias("dui_rate_pct"), rate("drug_crashes", "total_crashes", 2).alias("drug_rate_pct"))


def start_severity_increments(
    spark: SparkSession, source_dir: str, release_files: DataFrame, store: Workspace, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Maintain the stored severity mart from Parquet files of crash rows that arrive in ``source_dir``.

    Rows may come in any order and in batches of any size. ``release_files`` says which file owns each year; when that listing changes, start a
    new stream with its own checkpoint and workspace. While a crash that counts holds a number that can't be read, the mart stays as it
    was and an error is logged. Let the session use the RocksDB state store where there are many crashes for each executor.
    """
    releases = resolve_releases(release_files, warn=False)
    arriving = arriving_rows(spark, source_dir, files_per_batch)
    claims = crash_claims(arriving, releases).withColumn("entry", F.pmod(F.xxhash64("report_id"), F.lit(STATE_ENTRIES)))
    changes = claims.groupBy("entry").applyInPandasWithState(
        _take_over, "sign int, crash string", "first binary", "update", "NoTimeout")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        before = store.load(f"severity_totals/{batch_id - 1}") if batch_id else None
        totals = store.save(add_changes(before, batch).coalesce(1), f"severity_totals/{batch_id}")
        if totals.where("unreadable > 0").isEmpty():
            store.save(ordered(severity_mart(totals), MART), MART)
        else:
            log.error("batch %d: a crash holds a number that can't be read; the severity mart was not replaced", batch_id)

    return changes.writeStream.outputMode("update").foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir).start()
