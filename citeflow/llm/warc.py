r"""Web archives (WARC files): writing pages, and reading captures back whole.

A crawl stores a page as several records: what was asked (request), what came
back (response, or revisit where an earlier response holds the same payload)
and notes on it (metadata). `WARC-Concurrent-To` names the records that belong
together. `read_captures` joins them again, one nested row per capture.

Archives are read and written by the tasks, as streams: an archive is never in
memory whole. Their folder must be one that all executors reach through
pyarrow (local or shared paths, hdfs://, s3://, gs://).
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.session import materialise, work_path
from citeflow.sources.file_access import file_system, open_unpacked

BREAK = b"\r\n"
#: Pages shrink to within 1 % of what the usual level 6 gives, in two thirds of its time.
COMPRESSION = 4
CAPTURES = ("response", "revisit")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "date string, declared_digest string, http_header string, payload binary, payload_bytes long, payload_digest string"
)
_RECORD_ARROW = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type")]
    + [("concurrent_to", pa.list_(pa.string()))]
    + [(name, pa.string()) for name in ("refers_to", "target_uri", "date", "declared_digest", "http_header")]
    + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def record(record_type: str, record_id: str, content_type: str, block: bytes, **fields: str | None) -> bytes:
    """One record as a gzip member. Fields are named like concurrent_to for WARC-Concurrent-To; None is left out."""
    head = {"WARC-Type": record_type, "WARC-Record-ID": record_id}
    head |= {"WARC-" + name.title().replace("_", "-").replace("Uri", "URI"): value for name, value in fields.items() if value}
    head |= {"Content-Type": content_type, "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + BREAK + block + BREAK * 2, COMPRESSION)


def transaction(page: dict) -> bytes:
    """The records of one page: its response or revisit, the request and the metadata, which name the former."""

    def name(page_id: int | None, part: str) -> str:
        return f"<{uuid.UUID(hashlib.md5(f'{page_id} {page['digest']} {part}'.encode()).hexdigest()).urn}>"

    url = quote(page["url"] or "", safe="%/:=&?~#+!$,;'@()*[]")
    _, host, path, query, _ = urlsplit(url) if not re.search(r"//[^/]*[\[\]]", url) else ("", "", url, "", "")
    own, digest = name(page["page_id"], "capture"), f"sha256:{page['digest']}"
    asked = f"GET {path or '/'}{'?' + query if query else ''} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    notes = f"page_id: {'' if page['page_id'] is None else page['page_id']}\r\n"
    common = {"target_uri": url, "date": page["date"]}
    http = "application/http; msgtype="
    if page["same_as"] is None:
        capture = record("response", own, http + "response", header + page["payload"], payload_digest=digest, **common)
    else:
        notes += f"same_payload_as: {page['same_as']}\r\n"
        links = {"refers_to": name(page["same_as"], "capture"), "profile": SAME_PAYLOAD, "payload_digest": digest}
        capture = record("revisit", own, http + "response", header, **links, **common)
    part = {"concurrent_to": own, **common}
    return (
        capture
        + record("request", name(page["page_id"], "request"), http + "request", asked, **part)
        + record("metadata", name(page["page_id"], "metadata"), "application/warc-fields", notes.encode(), **part)
    )


def with_first_copy(pages: DataFrame, least_bytes: int, pieces: int = 1000) -> DataFrame:
    """pages (with page_id, payload and digest) plus same_as: the smallest page_id with an
    equal payload, null where the page has that page_id itself or nothing equals it.

    Payloads on more than 1/`pieces` of all pages, of which there are at most
    `pieces`, are looked up in a broadcast table, so no task gets all pages of
    such a group. The others are joined as the size of their table suggests.
    """
    repeated = materialise(
        pages.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("times"))
        .filter("times > 1"),
        "repeated_payloads",
    )
    large = F.col("times") > pages.count() / pieces
    often = repeated.filter(large).select("digest", F.col("first").alias("first_of_many"))
    others = repeated.filter(~large).select(F.col("digest").alias("key"), "first")
    # Pages found in the broadcast table need no partner; their own keys spread them out.
    key = F.when(F.col("first_of_many").isNull(), F.col("digest")).otherwise(F.concat(F.lit("page "), F.xxhash64("page_id", "url")))
    found = pages.join(F.broadcast(often), "digest", "left").withColumn("key", key).join(others, "key", "left")
    first = F.coalesce("first_of_many", "first")
    return found.withColumn("same_as", F.when(~first.eqNullSafe(F.col("page_id")), first)).drop("key", "first_of_many", "first")


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 100) -> None:
    """Write every page as a capture into new *.warc.gz files under folder, one per task.

    pages needs page_id, url and html; other columns are ignored. The payload
    is the html in UTF-8, null being empty. Of pages whose payloads are equal
    and have at least `least_bytes` bytes, the smallest page_id becomes a
    response, the others revisits of it; all other pages become responses.
    Rows that repeat a page_id and its html are equal captures.

    A task writes to a hidden file and renames it when done, so a repeated task
    replaces its own archive and a failed one leaves none that readers see.
    """
    run = uuid.uuid4().hex
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, base = file_system(folder)
        name = f"{run}-{task.partitionId():06d}.warc.gz"
        hidden = posixpath.join(base, f".{task.taskAttemptId()}-{name}")
        written = 0
        with store.open_output_stream(hidden, compression=None) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    out.write(transaction(page))
                    written += 1
        store.move(hidden, posixpath.join(base, name))
        yield pa.RecordBatch.from_pydict({"written": [written]})

    payload = F.coalesce("html", F.lit("")).cast("string").cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = with_first_copy(rows.withColumn("digest", F.sha2("payload", 256)), least_bytes)
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows.select("page_id", "url", "payload", "digest", "same_as", date.alias("date")).mapInArrow(write, "written long").agg(F.sum("written")).collect()


def parse_records(stream, payload_of: tuple[str, ...] | None) -> Iterator[dict]:
    """The records of an unpacked archive in order."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        length = int(fields["content-length"][0])
        block = stream.read(length)
        if len(block) < length:
            raise EOFError("a WARC record is cut short")
        one = lambda name: fields.get(name, [None])[0]
        header = None
        if (one("content-type") or "").startswith("application/http"):
            header, _, block = block.partition(BREAK * 2)
            header = header.decode("utf-8", "replace")
        yield {
            "record_id": one("warc-record-id"),
            "record_type": one("warc-type"),
            "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": one("warc-refers-to"),
            "target_uri": one("warc-target-uri"),
            "date": one("warc-date"),
            "declared_digest": one("warc-payload-digest"),
            "http_header": header,
            "payload": block if payload_of is None or one("warc-type") in payload_of else None,
            "payload_bytes": len(block),
            "payload_digest": hashlib.sha256(block).hexdigest(),
        }


def read_records(spark: SparkSession, folder: str, payload_of: tuple[str, ...] | None = None, batch_bytes: int = 1 << 24) -> DataFrame:
    """One row per record of all *.warc and *.warc.gz files in folder, as RECORD describes.

    An HTTP block is cut into http_header and payload. With `payload_of`, only
    records of these types bring their payload; all bring its size and SHA-256. A damaged archive raises an error.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with open_unpacked(path) as stream:
                for row in parse_records(stream, payload_of):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held > batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    return files.select("path").mapInArrow(read, RECORD)


def read_captures(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """One row per response or revisit, with the request and metadata records that belong to it.

    Columns: capture_id, record_type, target_uri, date, refers_to, http_header,
    payload (null for revisits), payload_bytes, payload_digest (SHA-256 in
    lower-case hex), requests (HTTP headers) and metadata (texts), both arrays
    in the order of their record identifiers, empty where there are none.

    Either side of a pair may name the other. What belongs to no capture is
    left out. Size and digest of a revisit's payload are those that it states.
    Without `payload`, that column is null and the archives are read only once.
    """
    parts = materialise(read_records(spark, folder, payload_of=("request", "metadata")), "capture_parts")
    named = parts.select("record_id", "record_type", F.explode("concurrent_to").alias("other"))
    is_capture = F.col("record_type").isin(*CAPTURES)
    pairs = named.filter(~is_capture).select(F.col("other").alias("capture_id"), "record_id")
    pairs = pairs.union(named.filter(is_capture).select("record_id", "other")).distinct()
    part = F.struct("record_id", "record_type", F.coalesce("http_header", F.col("payload").cast("string")).alias("text"))
    attached = (
        parts.filter(F.col("record_type").isin("request", "metadata"))
        .join(pairs, "record_id")
        .groupBy("capture_id")
        .agg(F.array_sort(F.collect_set(part)).alias("parts"))
    )
    texts = lambda kind: F.coalesce(
        F.transform(F.filter("parts", lambda p: p["record_type"] == kind), lambda p: p["text"]), F.array().cast("array<string>")
    )
    revisit = F.col("record_type") == "revisit"
    stated = F.regexp_extract("http_header", r"(?i)\ncontent-length:\s*(\d+)", 1).try_cast("long")
    return (
        (read_records(spark, folder, payload_of=("response",)) if payload else parts)
        .filter(is_capture)
        .select(
            F.col("record_id").alias("capture_id"),
            "record_type",
            "target_uri",
            "date",
            "refers_to",
            "http_header",
            "payload",
            F.when(revisit, stated).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
            F.when(revisit, F.regexp_extract("declared_digest", "^sha256:(.*)$", 1)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        )
        .join(attached, "capture_id", "left")
        .withColumns({"requests": texts("request"), "metadata": texts("metadata")})
        .drop("parts")
    )


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into archives and describe each page as its capture has it."""
    archive = work_path(spark, "archives", unique=True)
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    noted = lambda name: F.regexp_extract(F.get("metadata", F.lit(0)), rf"(?m)^{name}: (-?\d+)\r?$", 1).try_cast("long")
    return read_captures(spark, archive, payload=False).select(
        noted("page_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", noted("same_payload_as").alias("refers_to")
    )
