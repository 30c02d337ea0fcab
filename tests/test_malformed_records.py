"""Archive readers: records that do not fit the nine fields, and quoted line breaks."""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import functions as F

from cartlake.plans import ingest
from cartlake.schema import EVENT_FIELDS
from cartlake.sources import archives

HEADER = ",".join(EVENT_FIELDS)
# Lines made up for the test: good, cut short, blank, too long, with a line break in the brand, a lone time,
# a quote that is never closed, a quote inside a plain field.
GOOD = "2025-01-01 10:00:00 UTC,view,1,2,,NA,3.5,4,s1"
SHORT = "2025-01-01 10:00:01 UTC,view,1"
LONG = "2025-01-01 10:00:02 UTC,view,1,2,,b,3.5,4,s1,more"
BROKEN = '2025-01-01 10:00:03 UTC,view,1,2,,"two\nlines, ""quoted""",3.5,4,s2'
LONE = "2025-01-01 10:00:04 UTC"
UNCLOSED = '2025-01-01 10:00:05 UTC,view,1,2,,"open,3.5,4,s3'
INCHES = '2025-01-01 10:00:06 UTC,view,1,2,,5" pan,3.5,4,s4'
TEXT = "\n".join([HEADER, GOOD, SHORT, "", LONG, BROKEN, LONE, GOOD]) + "\n"


def _check(lines):
    parsed = ingest.parse_raw_lines(lines)
    good = parsed.where("error IS NULL").select("brand", "user_session").collect()
    assert sorted(map(tuple, good), key=str) == sorted(
        [(None, "s1"), (None, "s1"), ('two\nlines, "quoted"', "s2")], key=str)
    aside = ingest.quarantine_bad_lines(lines).select("field", "value").collect()
    assert sorted(map(tuple, aside)) == sorted(("event_time", archives.MALFORMED + t) for t in (SHORT, LONG, LONE))


def test_csv_keeps_malformed_records_apart(spark, tmp_path):
    (tmp_path / "2025-Jan.csv").write_text(TEXT)
    _check(archives.scan_csv(spark, str(tmp_path / "2025-Jan.csv")))


def test_zip_keeps_malformed_records_apart(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "2025-Jan.csv.zip", "w") as z:
        z.writestr("2025-Jan.csv", TEXT)
    lines = archives.scan_zipped_csv(spark, str(tmp_path))
    _check(lines)
    numbers = {r.line_no: r.event_time for r in lines.collect()}
    # Positions in the file: line 4 is blank, and the record of line 6 goes on in line 7.
    assert sorted(numbers) == [2, 3, 5, 6, 8, 9]
    assert numbers[3] == archives.MALFORMED + SHORT and numbers[8] == archives.MALFORMED + LONE


def _split_csv(spark, path, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        return archives.scan_csv(spark, str(path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("zipped", [False, True])
def test_unclosed_quote_costs_one_record(spark, tmp_path, zipped, ending):
    """A quoted line break and unclosed quotes among good lines, whatever split they fall into."""
    body = [GOOD] * 300 + [UNCLOSED] + [GOOD] * 300 + [BROKEN, UNCLOSED, INCHES] + [GOOD] * 300 + [UNCLOSED]
    text = ending.join([HEADER, *body])
    if zipped:
        with zipfile.ZipFile(tmp_path / "2025-Jan.csv.zip", "w") as z:
            z.writestr("2025-Jan.csv", text)
        lines = archives.scan_zipped_csv(spark, str(tmp_path))
    else:
        (tmp_path / "2025-Jan.csv").write_bytes(text.encode())
        lines = _split_csv(spark, tmp_path / "2025-Jan.csv", 3000)
    parsed = ingest.parse_raw_lines(lines)
    found = parsed.groupBy("error", "user_session", "brand").count().collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, "s1", None, 900), (None, "s2", 'two\nlines, "quoted"', 1), (None, "s4", '5" pan', 1), ("event_time", None, None, 3)],
        key=str)
    numbers = [r["line_no"] for r in lines.select("line_no").orderBy("line_no").collect()]
    assert numbers == [n for n in range(2, 908) if n != 604]


def test_large_csv_is_read_in_splits(spark, tmp_path):
    (tmp_path / "2025-Jan.csv").write_text("\n".join([HEADER, *[GOOD] * 5000]))
    tasks = []
    original = archives.kept
    archives.kept = lambda lines, folder: tasks.append(lines.rdd.getNumPartitions()) or original(lines, folder)
    try:
        assert _split_csv(spark, tmp_path / "2025-Jan.csv", 20_000).count() == 5000
    finally:
        archives.kept = original
    assert tasks[0] > 5


def test_one_archive_per_task(spark, tmp_path):
    for month in ("Jan", "Feb", "Mar", "Apr", "May", "Jun"):
        with zipfile.ZipFile(tmp_path / f"2025-{month}.csv.zip", "w") as z:
            z.writestr("events.csv", f"{HEADER}\n{GOOD}\n")
    lines = archives.zipped_lines(archives.archive_files(spark, str(tmp_path)))
    assert lines.select(F.spark_partition_id()).distinct().count() == 6


def test_header_is_checked(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "2025-Jan.csv.zip", "w") as z:
        z.writestr("events.csv", GOOD)
    with pytest.raises(Exception, match="unexpected header"):
        archives.scan_zipped_csv(spark, str(tmp_path)).collect()
