"""Links to release files on stored snapshots of the data portal's page.

Anchors are found with regular expressions evaluated in the JVM
(``regexp_extract_all``), numbered in document order with ``posexplode``,
and compared with the landing listing by an anti join, so pages of any
number and size are processed in parallel. Executors fetch the files that are
new and land them in a shared folder.
"""

from __future__ import annotations

import io
import json
import logging
import os
import shutil
import uuid
import zipfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

LINK_CLASS = "resource-url-analytics"
# Folders beside the landed files: what is not complete yet, and a receipt for each fetched file.
_UNDER_WAY, _RECEIPTS = "_under_way", "_receipts"
_COPIED = 1 << 20
_FETCHED = pa.schema([("file_name", pa.string()), ("status", pa.string()), ("landed_files", pa.list_(pa.string())), ("error", pa.string())])
# An ``<a>`` start tag; attribute values are double-quoted and may hold ``>``.
# Possessive repeats keep the matcher's stack flat on tags of any length.
_ANCHOR = r'(?is)<a(?:\s(?:[^>"]++|"[^"]*+")*+)?>'
_ATTRIBUTE = r'(?is)\s([^\s=">/]+)\s*=\s*"([^"]*)"'


def _attribute(tag, name: str):
    """The value of a tag's first attribute of that name, as written; else null."""
    names = F.transform(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 1), F.lower)
    place = F.array_position(names, F.lit(name)).cast("int")
    return F.when(place > 0, F.get(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 2), place - 1))


def resource_links(pages: DataFrame, link_class: str = LINK_CLASS) -> DataFrame:
    """``(page_id, anchor_no, href, file_name)`` for each downloadable release link."""
    tags = pages.select("page_id", F.regexp_extract_all("html", F.lit(_ANCHOR), 0).alias("_tags"))
    qualifying = tags.select(
        "page_id",
        F.filter(
            "_tags",
            lambda t: F.array_contains(F.split(F.trim(F.coalesce(_attribute(t, "class"), F.lit(""))), r"\s+"),
                                       link_class),
        ).alias("_links"),
    )
    numbered = qualifying.select("page_id", F.posexplode("_links").alias("_pos", "_tag"))
    with_href = numbered.select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("anchor_no"), _attribute(F.col("_tag"), "href").alias("href")
    ).where(F.col("href").isNotNull() & (F.col("href") != ""))
    named = with_href.withColumn("file_name", F.substring_index("href", "/", -1))
    return named.where(F.col("file_name").endswith(".csv") | F.col("file_name").endswith(".zip"))


def new_resources(links: DataFrame, release_files: DataFrame) -> DataFrame:
    """Links whose file has not landed yet (exact, case-sensitive name match)."""
    landed = release_files.select(F.col("file_name").alias("_landed"))
    return links.join(landed, F.col("file_name") == F.col("_landed"), "left_anti")


def files_to_fetch(pages: DataFrame, release_files: DataFrame) -> DataFrame:
    """One row per new file: the link of the newest page listing it, and how many pages list it."""
    links = new_resources(resource_links(pages), release_files)
    dated = links.join(pages.select("page_id", "fetched_at"), "page_id")
    order = F.struct(F.col("fetched_at"), -F.col("page_id"), -F.col("anchor_no"))
    return dated.groupBy("file_name").agg(
        F.max_by("href", order).alias("href"),
        F.count_distinct("page_id").alias("pages"),
    ).select("file_name", "href", "pages", F.col("file_name").endswith(".zip").alias("is_archive"))


def _write(fs: FileSystem, path: str, content: BinaryIO) -> None:
    fs.create_dir(os.path.dirname(path), recursive=True)
    with fs.open_output_stream(path) as out:
        shutil.copyfileobj(content, out, _COPIED)


def _member_names(archive: zipfile.ZipFile) -> list[str]:
    """The files of an archive by stored name, each once; a name that leads out of the folder makes it unreadable."""
    names = sorted({i.filename for i in archive.infolist() if not i.is_dir()})
    for name in names:
        if name.startswith("/") or ".." in name.split("/"):
            raise zipfile.BadZipFile(f"unsafe member name {name!r}")
    return names


def _land(fs: FileSystem, folder: str, file_name: str, content: bytes) -> list[str]:
    """Put a file, or the members of an archive, into ``folder``; returns their names.

    Everything is written under names of this attempt first. Files get their own names once all of them are complete.
    """
    attempt = f"{folder}/{_UNDER_WAY}/{uuid.uuid4().hex}"
    if file_name.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = _member_names(archive)
            for name in names:
                with archive.open(name) as member:  # reading to the end checks the member
                    _write(fs, f"{attempt}/{name}", member)
    else:
        names = [file_name]
        _write(fs, f"{attempt}/{file_name}", io.BytesIO(content))
    for name in names:
        fs.create_dir(os.path.dirname(f"{folder}/{name}"), recursive=True)
        fs.move(f"{attempt}/{name}", f"{folder}/{name}")
    return names


def fetch_files(requests: DataFrame, landing_dir: str, fetch: Callable[[dict], bytes]) -> DataFrame:
    """Fetch files on the executors and land them in ``landing_dir``, a folder that all of them reach.

    ``requests`` has a row for each ``file_name``. ``fetch`` gets the row as a dict and returns the file's bytes; it runs on the
    executors. The members of a ``.zip`` land in its place. Returns ``file_name``, ``status`` (``landed`` or ``failed``),
    ``landed_files`` (what reached the folder, in order; empty when failed) and ``error``. A failure is logged and changes no other
    row, and leaves files that landed earlier as they are. A receipt for each landed file lets a rerun fetch only
    what is still missing. The work is done when the result is read; store it to do it once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(landing_dir)
        for batch in batches:
            out = []
            for request in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                name = request["file_name"]
                receipt = f"{folder}/{_RECEIPTS}/{name}"
                try:
                    if fs.get_file_info(receipt).type == FileType.File:
                        with fs.open_input_stream(receipt) as known:
                            landed = json.loads(known.read())
                    else:
                        landed = _land(fs, folder, name, fetch(request))
                        draft = f"{folder}/{_UNDER_WAY}/{uuid.uuid4().hex}/receipt"
                        _write(fs, draft, io.BytesIO(json.dumps(landed).encode()))
                        fs.create_dir(os.path.dirname(receipt), recursive=True)
                        fs.move(draft, receipt)
                    out.append({"file_name": name, "status": "landed", "landed_files": landed, "error": None})
                except Exception as exc:  # whatever a server or an archive can do wrong concerns one file only
                    log.warning("%s could not be fetched: %s", name, exc)
                    out.append({"file_name": name, "status": "failed", "landed_files": [], "error": f"{type(exc).__name__}: {exc}"})
            yield pa.RecordBatch.from_pylist(out, _FETCHED)

    return requests.repartition("file_name").mapInArrow(run, "file_name string, status string, landed_files array<string>, error string")
