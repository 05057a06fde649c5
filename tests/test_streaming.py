import datetime
import os
import time

import duckdb
import pytest

from citeflow.operators import ranking
from citeflow.plans import ingest
from citeflow.schema import ELEMENT_SCHEMA, STAGED_SCHEMA
from citeflow.sources import tables
from citeflow.streaming import arrivals, latest
from citeflow.streaming import ingest as stream_ingest
from citeflow.streaming.common import stream_table
from table_helpers import data_root, spark_rows


def _split(spark, folder, name, out, parts):
    """Copy a table into ``parts`` Parquet files under ``out/name.parquet``."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    df.repartition(parts).write.parquet(os.path.join(out, f"{name}.parquet"))


def test_latest_revision_stream_any_split_with_restart(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    landing = str(tmp_path / "in")
    _split(spark, folder, "staged_citations", landing, 6)
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    files = sorted(f for f in os.listdir(os.path.join(landing, "staged_citations.parquet")) if f.endswith(".parquet"))
    # First run sees a few files at a time; the rest land later, then restart.
    hidden = os.path.join(landing, "hidden")
    os.makedirs(hidden)
    for f in files[3:]:
        os.rename(os.path.join(landing, "staged_citations.parquet", f), os.path.join(hidden, f))
    stream = stream_table(spark, landing, "staged_citations", STAGED_SCHEMA, max_files_per_trigger=1)
    latest.start_latest_revision(stream, output, checkpoint)
    for f in files[3:]:
        os.rename(os.path.join(hidden, f), os.path.join(landing, "staged_citations.parquet", f))
    stream = stream_table(spark, landing, "staged_citations", STAGED_SCHEMA, max_files_per_trigger=2)
    latest.start_latest_revision(stream, output, checkpoint)
    got = spark_rows(latest.read_latest_revision(spark, output))
    want = spark_rows(ranking.latest_revision(ranking.ranked_rows(tables.staged(spark, folder))).select("pmid", "doi", "date_revised", "source_file"))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_arrivals_match_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    got = spark_rows(arrivals.stream_hourly_arrivals_job(spark, path))
    want = sorted(duckdb.sql(f"""
        SELECT time_bucket(INTERVAL 1 HOUR, file_modified_at AT TIME ZONE 'UTC') AS w, element, count(*)
        FROM (SELECT DISTINCT file_name, record_no, element, file_modified_at FROM read_parquet('{path}/citation_records.parquet'))
        GROUP BY 1, 2""").fetchall(), key=repr)
    assert got == sorted(want, key=repr)


def test_copies_that_land_later_count_once(spark, tmp_path):
    # Made-up elements: the second landing repeats one of the first, hours late.
    first, late = datetime.datetime(2026, 5, 1, 12, 30), datetime.datetime(2026, 5, 1, 3, 10)
    landing = str(tmp_path / "in" / "citation_records.parquet")
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    for rows in ([("a.xml", 0, first), ("a.xml", 1, first)], [("a.xml", 1, first), ("b.xml", 0, late)]):
        landed = [(name, number, "PubmedArticle", "<PubmedArticle/>", at) for name, number, at in rows]
        spark.createDataFrame(landed, ELEMENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        arrivals.log_elements(stream_table(spark, str(tmp_path / "in"), "citation_records", ELEMENT_SCHEMA), output, checkpoint)
    counts = {(r.window_start.hour, r.elements) for r in arrivals.count_logged(spark, output).collect()}
    assert counts == {(12, 2), (3, 1)}


def test_watermarked_arrivals_never_exceed_full_counts(spark):
    path = os.path.join(data_root(), "sf0.01")
    full = {(r.window_start, r.element): r.elements for r in arrivals.stream_hourly_arrivals_job(spark, path).collect()}
    marked = arrivals.stream_watermarked_arrivals_job(spark, path).collect()
    assert marked
    assert all(r.elements <= full[(r.window_start, r.element)] for r in marked)


def test_watermarked_arrivals_keep_few_state_partitions(spark, tmp_path):
    path, before = os.path.join(data_root(), "sf0.001"), spark.conf.get("spark.sql.shuffle.partitions")
    stream = stream_table(spark, path, "citation_records", ELEMENT_SCHEMA, max_files_per_trigger=1)
    query = arrivals.run_hourly_arrivals(stream, str(tmp_path / "out"), str(tmp_path / "cp"), watermark="6 hours")
    states = [state["numShufflePartitions"] for batch in query.recentProgress for state in batch["stateOperators"]]
    assert states and max(states) <= 4 < int(before) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ingest_stream_equals_resume_and_restarts_cleanly(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    landing = str(tmp_path / "in")
    _split(spark, folder, "citation_records", landing, 4)
    base, checkpoint = str(tmp_path / "base"), str(tmp_path / "cp")
    listing, staged = tables.listing(spark, folder), tables.staged(spark, folder)
    stream = stream_table(spark, landing, "citation_records", ELEMENT_SCHEMA, max_files_per_trigger=1)
    stream_ingest.start_ingest_stream(spark, stream, listing, base, checkpoint, already_staged=staged)
    first = spark_rows(stream_ingest.read_staged_stream(spark, base))
    stream_ingest.start_ingest_stream(spark, stream, listing, base, checkpoint, already_staged=staged)
    assert spark_rows(stream_ingest.read_staged_stream(spark, base)) == first
    want = spark_rows(ingest.resume_ingest(tables.elements(spark, folder), listing, staged))
    assert first == want


def test_watermark_drops_files_arriving_too_late(spark, tmp_path):
    # Made-up landed elements: two recent files, then one modified hours
    # earlier.  Spark filters late rows against the previous micro-batch's
    # watermark, so the late file lands third.
    def rows(name, hour, minute):
        t = datetime.datetime(2026, 5, 1, hour, minute)
        return [(name, i, "PubmedArticle", "<PubmedArticle/>", t) for i in range(3)]

    landing = tmp_path / "in" / "citation_records.parquet"
    for folder, name, hour, minute in [("a", "recent.xml", 12, 30), ("b", "next.xml", 12, 40), ("c", "late.xml", 5, 30)]:
        spark.createDataFrame(rows(name, hour, minute), ELEMENT_SCHEMA).coalesce(1).write.parquet(str(landing / folder))
        time.sleep(1.1)
    stream = (
        spark.readStream.schema(ELEMENT_SCHEMA).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(str(landing))
    )
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    arrivals.run_hourly_arrivals(stream, out, cp, watermark="1 hour")
    got = {(r.window_start.hour, r.elements) for r in arrivals.read_arrivals(spark, out).collect()}
    assert got == {(12, 6)}
