"""Release CSV files as lines of text, turned into landed row tables.

The files' lines may come from ``spark.read.text`` or any other source that
numbers them.  Fields are split by one regular expression in the JVM and
aligned by column name, so files may differ in column order, header spelling
and missing columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.text import normalize_header
from crashlake.operators.releases import list_release_files
from crashlake.schemas import ROW_NO, SOURCE_FILE, SPECS, TABLE_TYPES
from crashlake.sources.landing import Landing
from crashlake.sources.store import Workspace

log = logging.getLogger(__name__)

# A comma and the field after it: quoted, with doubled quotes inside, or plain.
_FIELD = r'(?s),(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV record; null when its quotes are not closed properly."""
    marked = F.concat(F.lit(","), line)

    def text(field: Column) -> Column:
        quoted = F.replace(F.substring(field, F.lit(3), F.length(field) - 3), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(field, F.lit(',"')), quoted).otherwise(F.substring(field, F.lit(2), F.length(field)))

    def read(found: Column) -> Column:
        return F.when(F.array_join(found, "") == marked, F.transform(found, text))

    # Within transform() the fields are split once, however often they are used.
    return F.transform(F.array(F.regexp_extract_all(marked, F.lit(_FIELD), 0)), read)[0]


def release_records(lines: DataFrame) -> DataFrame:
    """Every record of the release files among ``lines`` (``file_name``, ``line_no``, ``line``).

    Returns ``table_type``, ``source_file``, ``row_no``, the file's column
    ``names`` and the record's ``fields``.  The first line of a file is its header.
    """
    listing = lines.select("file_name", F.lit("").alias("folder"))
    files = list_release_files(listing.distinct()).select("table_type", "file_name")
    first = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("first_line"))
    header = F.coalesce(csv_fields(F.col("header")), F.array().cast("array<string>"))
    named = first.join(files, "file_name").select(
        "table_type", "file_name", "first_line", F.transform(header, normalize_header).alias("names"))
    return lines.join(named, "file_name").where("line_no > first_line").select(
        "table_type", F.col("file_name").alias(SOURCE_FILE), F.col("line_no").cast("long").alias(ROW_NO), "names",
        csv_fields(F.col("line")).alias("fields"))


def land_release_lines(lines: DataFrame, store: Workspace) -> Landing:
    """Store the listing and the rows of each table type in ``store``, and return them as a landing folder.

    Columns a file lacks are null and unknown ones are ignored.  A record
    shorter than its header is filled with nulls; one that is longer or has an
    unclosed quote is left out and kept in the table ``unreadable_records``.
    Of header fields with the same normalised name the first counts, and the
    file is reported.
    """
    store.save(lines.select("file_name", F.lit("").alias("folder")).distinct(), "release_files.parquet")
    records = store.save(release_records(lines), "release_records")
    fits = F.coalesce(F.size("fields") <= F.size("names"), F.lit(False)) & F.col("fields").isNotNull()
    unreadable = store.save(records.where(~fits), "unreadable_records")
    for r in unreadable.groupBy(SOURCE_FILE).count().toLocalIterator():
        log.warning("%s: %d records are longer than the header or have an unclosed quote", r[SOURCE_FILE], r["count"])
    clashing = records.where(F.size("names") > F.size(F.array_distinct("names"))).select(SOURCE_FILE).distinct()
    for r in clashing.toLocalIterator():
        log.warning("%s: several headers normalise to the same column name", r[SOURCE_FILE])
    for table_type in TABLE_TYPES:
        spec = SPECS[table_type]
        columns = [F.get("fields", F.array_position("names", F.lit(k)).cast("int") - 1).alias(k) for k in spec.columns]
        rows = records.where(fits & (F.col("table_type") == table_type)).select(SOURCE_FILE, ROW_NO, *columns)
        store.save(rows, f"{spec.landing_table}.parquet")
    return Landing(store.spark, store.root)
