"""Downloaded release archives: ZIP expansion, header normalisation, record reading.

Archives are expanded on executors with ``mapInPandas``: each task opens the
archives of its partition with the standard ``zipfile`` and ``csv`` modules
and streams CSV records out in bounded batches, so no archive ever passes
through the driver.  An archive that cannot be read yields one row carrying
the error instead of failing the job, and the executor logs it.

Headers are normalised and records are turned into named values with Column
expressions, so everything after the expansion stays inside the JVM.
"""

from __future__ import annotations

import csv
import io
import logging
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.text import MISSING_TOKENS, normalize_header

log = logging.getLogger(__name__)

RECORD_SCHEMA = "archive_id long, member string, record_no int, fields array<string>, error string"
_BATCH_ROWS = 10_000
# Fields may be as long as a C long counts; the csv module stops at 131,072 characters otherwise.
_LONGEST_FIELD = 2**31 - 1
# Stands for a carriage return that ends no line while the csv module, which would end a record there, reads it.
_LONE_RETURN = "\ue00d"


def _records(archive: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    """CSV records of a member, read as a stream: double-quoted fields, LF or CRLF line ends."""
    csv.field_size_limit(_LONGEST_FIELD)
    with io.TextIOWrapper(archive.open(member), encoding="utf-8", newline="\n") as lines:
        marked = (re.sub(r"\r(?!\n)", _LONE_RETURN, line) for line in lines)
        for fields in csv.reader(marked, delimiter=",", quotechar='"', doublequote=True, strict=True):
            yield [x.replace(_LONE_RETURN, "\r") for x in fields] or [""]


def _expand(archive_id: int, content: bytes) -> Iterator[tuple]:
    """Records of every ``.csv`` member, or one error row when the archive cannot be read.

    Every member is read to its end before the first record goes out, so an
    archive that turns out to be damaged leaves no half result.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
        if bad is not None:
            raise zipfile.BadZipFile(f"corrupt member {bad}")
        members = [i.filename for i in zf.infolist() if i.filename.endswith(".csv")]
        for member in members:
            for _ in _records(zf, member):
                pass
    except Exception as exc:  # any unreadable archive becomes an error row
        log.warning("archive %s could not be read: %s", archive_id, exc)
        yield (archive_id, None, None, None, f"{type(exc).__name__}: {exc}")
        return
    for member in members:
        for n, fields in enumerate(_records(zf, member), start=1):
            yield (archive_id, member, n, fields, None)


def _expand_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive_id", "member", "record_no", "fields", "error"]
    for batch in batches:
        out: list[tuple] = []
        for archive_id, content in zip(batch["archive_id"], batch["content"]):
            for row in _expand(int(archive_id), bytes(content)):
                out.append(row)
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=columns)


def unzip_archives(archives: DataFrame) -> DataFrame:
    """``(archive_id, member, record_no, fields, error)`` for every archive."""
    src = archives.select(F.col("archive_id").cast("long"), F.col("content"))
    return src.mapInPandas(_expand_partition, RECORD_SCHEMA)


def normalize_headers(records: DataFrame) -> DataFrame:
    """One row per header field of each member: position, header and normalised column name."""
    headers = records.where((F.col("record_no") == 1) & F.col("error").isNull())
    exploded = headers.select("archive_id", "member", F.posexplode("fields").alias("pos", "header"))
    return exploded.select(
        "archive_id", "member", (F.col("pos") + 1).cast("int").alias("position"), "header",
        normalize_header(F.col("header")).alias("column_name"),
    )


def header_collisions(headers: DataFrame) -> DataFrame:
    """Members whose normalised names collide, with the colliding name."""
    return (
        headers.groupBy("archive_id", "member", "column_name").agg(F.count(F.lit(1)).alias("fields"))
        .where(F.col("fields") > 1)
    )


def read_release_csv(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Named values of every data record of readable, unambiguous ``.csv`` members.

    A record shorter than its header gets nulls for the missing fields; a
    longer one is left out, as are records whose fields are all missing.
    Members whose normalised header names collide are left out as invalid.
    """
    bad = header_collisions(headers).select("archive_id", "member").distinct()
    names = (
        headers.join(bad, ["archive_id", "member"], "left_anti")
        .groupBy("archive_id", "member")
        .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_cols"))
        .select("archive_id", "member", F.transform("_cols", lambda s: s["column_name"]).alias("_names"))
    )
    data = records.where((F.col("record_no") > 1) & F.col("error").isNull()).join(names, ["archive_id", "member"])
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    values = F.transform(
        F.sequence(F.lit(1), F.size("_names")),
        lambda i: F.when(~F.array_contains(tokens, F.try_element_at("fields", i)), F.try_element_at("fields", i)),
    )
    shaped = data.where(F.size("fields") <= F.size("_names")).select(
        "archive_id", "member", "record_no", F.arrays_zip(F.col("_names").alias("n"), values.alias("v")).alias("_nv")
    ).where(F.exists("_nv", lambda x: x["v"].isNotNull()))
    return shaped.select("archive_id", "member", "record_no", F.explode("_nv").alias("_x")).select(
        "archive_id", "member", "record_no", F.col("_x.n").alias("column_name"), F.col("_x.v").alias("value")
    )
