"""Reading landed monthly files: plain CSV and zipped CSV archives.

Both return landed lines in the shape of ``raw_event_lines``: the file name,
when it landed (the file's modification time), the line number and the nine
event fields as text, so the same parsing rules and quarantine apply
(``functions.parsing``).

* Plain CSV is read line by line and in splits, so one large file runs in many
  tasks.
* ZIP archives cannot be split. Their paths are listed by the ``binaryFile``
  source without reading contents, spread one archive per task, and each task
  streams the lines of its archive. An archive must hold exactly one file.

The lines are kept once as Parquet in the shared folder, and records are formed
from there. A line with nine fields and closed quotes is a record, whatever
stands before it. Only the other lines, which are few, are put in order and
joined while a quote is open. So line breaks inside quotes belong to the value,
and a quote that is never closed costs its own record and no other.

A record with more or fewer than nine fields is never cut or padded to fit:
its text stands in ``event_time`` behind ``MALFORMED``, which no time parses
from, so every load sets it aside in the quarantine with text and reason.
Blank lines are no records. A record of several lines has the number of its first.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cartlake.schema import EVENT_FIELDS, RAW_LINE_SCHEMA
from cartlake.session import new_work_dir, prepare

#: Stands before the text of a record that does not have one value per field.
MALFORMED = f"not {len(EVENT_FIELDS)} fields: "

TEXT_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("delivered_at", TimestampType()),
        StructField("line_no", LongType()),
        StructField("text", StringType()),
    ]
)

_RECORD = "_record"
_FIELDS = ", ".join(f"{f} string" for f in [*EVENT_FIELDS, _RECORD])
_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _RECORD,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# --- text lines ---------------------------------------------------------------------


def csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Numbered text lines of CSV files, in the shape of ``TEXT_LINE_SCHEMA``.

    ``source_file`` is the name of the file, or of the folder holding the file's
    parts; each part has its own header and line numbers.
    """
    prepare(spark)
    path = F.col("_metadata.file_path")
    parent = F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)
    name = F.when(F.lower(parent).endswith(".csv"), parent).otherwise(F.regexp_extract(path, r"([^/]+)$", 1))
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        name.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.xxhash64(path).alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("text"),
    )
    lines = kept(lines, new_work_dir(spark, "csv-lines"))
    # A split holds neighbouring lines of one file, so a few numbers for each split number all lines.
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_file", "_split").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    splits = splits.select(
        "_file", "_split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift")
    )
    numbered = lines.join(splits, ["_file", "_split"])
    return numbered.select("source_file", "delivered_at", (F.col("_place") + F.col("_shift")).alias("line_no"), "text", "_file")


def _unzip():
    """A self-contained function streaming the lines of archives, for executors."""

    def unzip(batches: Iterator) -> Iterator:
        import io
        import os
        import zipfile
        from itertools import islice

        import pyarrow as pa
        import pyarrow.fs as pafs

        def open_file(path):
            if path.startswith("file:"):
                local = path[len("file:"):]
                while local.startswith("//"):
                    local = local[1:]
                return open(local, "rb")
            fs, inner = pafs.FileSystem.from_uri(path)
            return fs.open_input_file(inner)

        for batch in batches:
            for path, landed in zip(batch.column("path").to_pylist(), batch.column("modificationTime").to_pylist()):
                name = os.path.basename(path.rstrip("/"))
                with open_file(path) as raw, zipfile.ZipFile(raw) as archive:
                    members = [m for m in archive.infolist() if not m.is_dir()]
                    if len(members) != 1:
                        raise ValueError(f"{name}: expected one file in the archive, found {len(members)}")
                    with archive.open(members[0]) as member:
                        texts = io.TextIOWrapper(member, encoding="utf-8", errors="replace", newline="\n")
                        number = 1
                        while lines := [text.removesuffix("\n") for text in islice(texts, 10_000)]:
                            n = len(lines)
                            yield pa.RecordBatch.from_arrays(
                                [
                                    pa.array([name] * n),
                                    pa.array([landed] * n, pa.timestamp("us", tz="UTC")),
                                    pa.array(range(number, number + n), pa.int64()),
                                    pa.array(lines, pa.string()),
                                ],
                                ["source_file", "delivered_at", "line_no", "text"],
                            )
                            number += n

    return unzip


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``modificationTime`` of every ``*.zip`` archive below ``folder``; contents are not read."""
    prepare(spark)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(folder)
        .select("path", "modificationTime")
    )


def zipped_lines(files: DataFrame) -> DataFrame:
    """Numbered text lines of the given archives, one task per archive."""
    n = files.count()
    if n == 0:
        return files.sparkSession.createDataFrame([], TEXT_LINE_SCHEMA)
    # As many ranges as there are paths: each task gets one archive.
    return files.repartitionByRange(n, "path").mapInArrow(_unzip(), TEXT_LINE_SCHEMA)


def kept(lines: DataFrame, folder: str) -> DataFrame:
    """Write lines below a new folder, divided by their file, and read them back."""
    lines.write.partitionBy("source_file").parquet(f"{folder}/lines")
    # The schema keeps a file name text, whatever it looks like.
    return lines.sparkSession.read.schema(lines.schema).parquet(f"{folder}/lines").select(*lines.columns)


# --- records ------------------------------------------------------------------------


def _join_open_lines():
    """A self-contained function joining lines while a quote is open, for executors.

    It gets lines that are no record of their own, in the order of their files.
    """
    width, names, malformed = len(EVENT_FIELDS), RAW_LINE_SCHEMA.names, MALFORMED

    def records(lines):
        """(first line's place, fields) of each record; ``lines`` are (place, text)."""
        import csv
        import sys

        csv.field_size_limit(sys.maxsize)

        def fields(texts):
            """The values of one record, or None while a quote is open or after a stray one."""
            try:
                return next(csv.reader([t + "\n" for t in texts[:-1]] + texts[-1:], strict=True), [])
            except csv.Error:
                return None

        def settled(pending):
            """The one record that the pending lines make, or their first line alone and the others anew."""
            values = fields([t for _, t in pending])
            if values is not None:
                values[-1:] = [v.removesuffix("\r") for v in values[-1:]]
                text = "\n".join(t for _, t in pending)
                yield pending[0][0], values if len(values) == width else [malformed + text] + [""] * (width - 1)
            else:
                yield pending[0][0], [malformed + pending[0][1]] + [""] * (width - 1)
                yield from records(pending[1:])

        pending = []
        for place, text in lines:
            if pending and place != (*pending[-1][0][:-1], pending[-1][0][-1] + 1):
                yield from settled(pending)
                pending = []
            if pending:
                pending.append((place, text))
                if text.count('"') % 2:
                    yield from settled(pending)
                    pending = []
            elif text.strip("\r"):
                pending = [(place, text)]
                if text.count('"') % 2 == 0 or fields([text]) is not None:
                    yield from settled(pending)
                    pending = []
        if pending:
            yield from settled(pending)

    def join(batches: Iterator) -> Iterator:
        from itertools import islice

        import pyarrow as pa

        def lines():
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("source_file", "delivered_at", "_file", "line_no")]
                yield from zip(zip(*columns), batch.column("text").to_pylist())

        found = records(lines())
        while some := list(islice(found, 1000)):
            head = [
                pa.array([place[0] for place, _ in some], pa.string()),
                pa.array([place[1] for place, _ in some], pa.timestamp("us", tz="UTC")),
                pa.array([place[3] for place, _ in some], pa.int64()),
            ]
            texts = [pa.array([values[k] for _, values in some], pa.string()) for k in range(width)]
            yield pa.RecordBatch.from_arrays(head + texts, names)

    return join


def records(lines: DataFrame) -> DataFrame:
    """Landed lines, every field as text, from the numbered text lines of headed CSV files."""
    if "_file" not in lines.columns:
        lines = lines.withColumn("_file", F.lit(0))
    header = ",".join(EVENT_FIELDS)
    is_header = F.regexp_replace("text", r'[\s"]', "") == header
    wrong = F.raise_error(F.concat("source_file", F.lit(": unexpected header")))
    body = lines.where((F.col("line_no") > 1) | F.when(is_header, False).otherwise(wrong.cast("boolean")))
    closed = (F.length("text") - F.length(F.translate("text", '"', ""))) % 2 == 0
    values = F.from_csv(F.regexp_replace("text", r"\r\z", ""), _FIELDS, _CSV_OPTIONS)
    parsed = body.withColumn("_values", values)
    whole = closed & F.col(f"_values.{_RECORD}").isNull() & (F.length("text") > 0)

    def value(field: str) -> Column:
        return F.coalesce(F.col(f"_values.{field}"), F.lit("")).alias(field)

    own = parsed.where(whole).select("source_file", "delivered_at", "line_no", *map(value, EVENT_FIELDS))
    place = ["source_file", "delivered_at", "_file", "line_no"]
    others = parsed.where(~whole).select(*place, "text").repartition(*place[:3]).sortWithinPartitions(*place)
    return own.unionByName(others.mapInArrow(_join_open_lines(), RAW_LINE_SCHEMA))


def scan_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed lines of headed CSV files; every field kept as text."""
    return records(csv_lines(spark, paths))


def scan_zipped_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines of every ``*.zip`` archive below ``folder``."""
    return records(kept(zipped_lines(archive_files(spark, folder)), new_work_dir(spark, "archive-lines")))
