import os
import uuid

import pytest

from citeflow.operators import ranking
from citeflow.plans import ingest, publish, report
from citeflow.sources import sinks, tables
from table_helpers import data_root, duck, duck_rows, spark_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flat_export_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert spark_rows(publish.flat_export_job(spark, path)) == duck_rows(duck(path), publish.FLAT_EXPORT_SQL)


def test_parquet_publish_replaces_and_caps_files(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.01")
    target = str(tmp_path / "report")
    spark.range(3).write.parquet(target)
    counts = publish.publish_report_parquet(tables.staged(spark, path), target)
    got = spark.read.parquet(target)
    assert spark_rows(got) == duck_rows(duck(path), report.COMPLETENESS_REPORT_SQL)
    assert counts["report_rows"] == got.count() and counts["input_rows"] == tables.staged(spark, path).count()
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) <= 5


def test_jdbc_modes_on_embedded_database(spark):
    path = os.path.join(data_root(), "sf0.001")
    staged = tables.staged(spark, path)
    want = duck_rows(duck(path), report.COMPLETENESS_REPORT_SQL)
    url = _derby()
    publish.publish_report_jdbc(staged, url, "R", DERBY)
    publish.publish_report_jdbc(staged, url, "R", DERBY)
    assert spark_rows(sinks.read_jdbc(spark, url, "R", DERBY)) == want
    with pytest.raises(Exception):
        publish.write_report_create_only(staged, url, "R", DERBY)
    assert spark_rows(sinks.read_jdbc(spark, url, "R", DERBY)) == want
    publish.write_report_create_only(staged, url, "R2", DERBY)
    assert spark_rows(sinks.read_jdbc(spark, url, "R2", DERBY)) == want
    publish.append_flat_export(staged, url, "F", DERBY)
    publish.append_flat_export(staged, url, "F", DERBY)
    assert sinks.read_jdbc(spark, url, "F", DERBY).count() == 2 * staged.count()


def test_merge_equals_rebuild_and_is_idempotent(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.01")
    staged = tables.staged(spark, path)
    table = str(tmp_path / "published")
    publish.publish_initial(spark, staged, table)
    new = ingest.resume_ingest(tables.elements(spark, path), tables.listing(spark, path), staged)
    first = publish.merge_report(spark, table, new)
    assert first.inserted + first.updated > 0
    assert spark_rows(publish.read_published(spark, table)) == spark_rows(ingest.updated_report(staged, new))
    second = publish.merge_report(spark, table, new)
    assert second == publish.ReportMerge(0, 0, 0)


def test_stage_records_replaces_only_written_stems(spark, tmp_path):
    path = os.path.join(data_root(), "odd")
    folder = str(tmp_path / "staged")
    start = tables.staged(spark, path)
    start.write.partitionBy("source_file").parquet(folder)
    before = {r.source_file: r[1] for r in start.groupBy("source_file").count().collect()}
    records = ingest.full_ingest(tables.elements(spark, path), tables.listing(spark, path))
    written = {r.source_file: r[1] for r in records.groupBy("source_file").count().collect()}
    got = {r.source_file: r.rows for r in publish.stage_records(records, folder).collect()}
    assert got == {**before, **written}


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_of_random_split_equals_full_report(spark, tmp_path, seed):
    from pyspark.sql import functions as F

    path = os.path.join(data_root(), "odd")
    staged = tables.staged(spark, path)
    part = staged.withColumn("_side", F.rand(seed) < 0.7)
    old, new = part.filter("_side").drop("_side"), part.filter("NOT _side").drop("_side")
    old, new = old.checkpoint(), new.checkpoint()
    table = str(tmp_path / "published")
    publish.publish_initial(spark, old, table)
    publish.merge_report(spark, table, new)
    assert spark_rows(publish.read_published(spark, table)) == spark_rows(ranking.completeness_report(old.unionByName(new)))


def test_flat_export_odd_rows(spark):
    # Made-up staged rows with awkward years, lists and missing text.
    rows = [
        (1, " 2019 ", ["G1", "G1"], None, ["D1", "D2"], None, "10.1/A", "t", "a"),
        (2, "2019a", [], ["C1"], None, "", None, None, None),
        (3, None, None, [], [], "1234-5678", "", "", ""),
    ]
    df = spark.createDataFrame(
        rows,
        "pmid bigint, year string, grants array<string>, chemical array<string>, mesh array<string>, "
        "journal_issn string, doi string, title string, abstract string",
    )
    got = {r.pmid: tuple(r) for r in publish.flat_export(df).collect()}
    assert got[1] == (1, "", "G1 G1", "", 2019, 2019, "D1 D2", "10.1/A", "a", "t")
    assert got[2] == (2, "", "", "C1", 0, 0, "", "", "", "")
    assert got[3] == (3, "1234-5678", "", "", 0, 0, "", "", "", "")


def test_numeric_looking_stems_stay_text(spark, tmp_path):
    from citeflow.schema import RECORD_SCHEMA

    # Made-up records whose stems look like numbers.
    rows = [(1, [], [], "", "", "", [], "10.1/a", "t", "a", "2020-01-01", "0933"), (2, [], [], "", "", "", [], "", "", "", "2020-01-01", "007")]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    path = str(tmp_path / "staged")
    sinks.write_staged(records, path)
    stems = sorted(r.source_file for r in tables.read_staged(spark, path).collect())
    assert stems == ["007", "0933"]
