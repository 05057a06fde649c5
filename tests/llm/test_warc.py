import gzip
import hashlib
import os

import pytest

from citeflow.llm import warc

PAGE = "page_id long, url string, html string"

# Pages made up for the test: equal ones, short ones, and payloads that look like records.
LONG = "é" * 50
RECORDS = "x" * 100 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (7, "https://a.example/x?y=1#z", LONG),
    (3, "https://b.example/ü b\r\nX: y", LONG),
    (9, None, LONG),
    (1, "http://c.example", "short"),
    (2, "http://c.example", "short"),
    (4, "http://[::1", None),
    (5, "", ""),
    (6, "http://d.example", RECORDS),
    (8, "http://d.example", RECORDS),
    (10, "http://e.example", "\x00 \U0001f600\r\n\r\n" * 3),
    (11, "http://f.example", "x" * 3_000_000),
]


def captured(spark, tmp_path, rows):
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(rows, PAGE).repartition(3), folder)
    return warc.read_captures(spark, folder), folder


def described(pages):
    """What each page becomes, by comparing all of them."""
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        equal = [p for p, _, other in pages if (other or "").encode() == payload]
        revisit = len(payload) >= 100 and page_id != min(equal)
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", min(equal) if revisit else None)
        )
    return sorted(rows)


def test_captures_are_whole(spark, tmp_path):
    captures, folder = captured(spark, tmp_path, PAGES)
    rows = {int(r.metadata[0].split()[1]): r for r in captures.collect()}
    assert len(rows) == len(PAGES) == captures.count()
    for page_id, _, html in PAGES:
        row = rows[page_id]
        assert len(row.requests) == len(row.metadata) == 1 and row.requests[0].startswith("GET ")
        source = row if row.record_type == "response" else next(r for r in rows.values() if r.capture_id == row.refers_to)
        assert bytes(source.payload).decode() == (html or "")
    assert not [name for name in os.listdir(folder) if not name.endswith((".warc.gz", ".crc"))]


def test_job_agrees_with_comparing_all_pages(spark, tmp_path):
    spark.createDataFrame(PAGES, PAGE).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(tuple(r) for r in warc.archive_pages_job(spark, str(tmp_path)).collect()) == described(PAGES)


def test_sample_pages(spark, folder):
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(tuple(r) for r in warc.archive_pages_job(spark, folder).collect()) == described(pages)


def test_no_pages_and_repeated_pages(spark, tmp_path):
    assert captured(spark, tmp_path / "none", [])[0].collect() == []
    rows = [(1, "u", LONG), (1, "u", LONG), (2, "u", LONG), (2, "u", LONG), (None, None, None)]
    found = captured(spark, tmp_path / "twice", rows)[0].collect()
    assert sorted(r.record_type for r in found) == ["response"] * 3 + ["revisit"] * 2
    assert all(len(r.metadata) == 1 for r in found)


def member(kind, name, block, **fields):
    return warc.record(kind, name, "application/http" if kind in ("request", "response") else "text/plain", block, **fields)


def test_archives_of_other_tools(spark, tmp_path):
    """The response names its request, another record names the response, and one belongs to nothing."""
    records = [
        warc.record("warcinfo", "<i>", "application/warc-fields", b"software: x\r\n"),
        member("request", "<q>", b"GET / HTTP/1.1\r\n\r\n"),
        member("response", "<r>", b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nmore", concurrent_to="<q>"),
        member("metadata", "<m>", b"note", concurrent_to="<r>"),
        member("metadata", "<lost>", b"note"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(member("response", "<s>", b"HTTP/1.1 200 OK\r\n\r\n")))
    rows = {r.capture_id: r for r in warc.read_captures(spark, str(tmp_path)).collect()}
    assert set(rows) == {"<r>", "<s>"}
    assert (bytes(rows["<r>"].payload), rows["<r>"].requests, rows["<r>"].metadata) == (b"body\r\n\r\nmore", ["GET / HTTP/1.1"], ["note"])
    assert (bytes(rows["<s>"].payload), rows["<s>"].requests, rows["<s>"].metadata) == (b"", [], [])


def test_damaged_archive_is_an_error(spark, tmp_path):
    whole = member("response", "<r>", b"HTTP/1.1 200 OK\r\n\r\nbody")
    (tmp_path / "a.warc.gz").write_bytes(whole[:-12])
    with pytest.raises(Exception, match="EOFError"):
        warc.read_records(spark, str(tmp_path)).collect()
