"""Citation XML files on disk: listing, validation and article scans.

A citation folder holds ``*.xml`` and ``*.xml.gz`` files (plus sidecars such
as ``.md5``, which are ignored).  Compressed files are unpacked while they are
read, so the archive stays intact and no unzip step is needed.

Ingest reads every file whole and in order (``read_files``): a strict parser
checks the document and cuts it into its articles, which are then parsed
exactly as element tables are, so both paths give identical records.
``read_articles`` is the plain XML-source scan (``rowTag=PubmedArticle``); it
is simpler but checks no more than single articles, and the XML source drops
text runs made only of white space.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions import extract as X
from citeflow.functions.text import strip_ws
from citeflow.sources import elements as E
from citeflow.sources.file_access import open_unpacked

CITATION_GLOB = "*.{xml,xml.gz}"


def list_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One row per citation file in ``folder``: ``file_name``, ``stem``,
    ``compressed``, ``size_bytes``, ``modified_at``.  File contents are not
    read (the ``content`` column is pruned)."""
    return describe_files(spark.read.format("binaryFile").option("pathGlobFilter", CITATION_GLOB).load(folder))


def describe_files(files: DataFrame) -> DataFrame:
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(
        F.col("path"),
        name.alias("file_name"),
        X.file_stem(name).alias("stem"),
        name.endswith(".gz").alias("compressed"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def check_sums(files: DataFrame) -> DataFrame:
    """Compare each citation file with its ``.md5`` sidecar.

    ``files`` has ``file_name`` and ``content``.  Returns ``file_name``,
    ``size_bytes`` and ``status``: ``ok``, ``differs``, or ``unchecked`` without a
    sidecar.  A sidecar gives the digest after its last ``=``; one without is no
    match.  The digest covers the bytes as delivered, still compressed.
    """
    name = F.col("file_name")
    text = F.decode("content", "ISO-8859-1")
    stated = F.when(F.contains(text, F.lit("=")), F.lower(strip_ws(F.substring_index(text, "=", -1))))
    sidecars = files.filter(name.endswith(".md5")).select(
        F.regexp_replace("file_name", r"\.md5$", "").alias("file_name"), F.coalesce(stated, F.lit("")).alias("stated")
    )
    found = files.filter(name.endswith(".xml") | name.endswith(".xml.gz")).select(
        "file_name", F.octet_length("content").cast("long").alias("size_bytes"), F.md5("content").alias("digest")
    )
    status = F.when(F.col("stated").isNull(), "unchecked").when(F.col("stated") == F.col("digest"), "ok").otherwise("differs")
    return found.join(sidecars, "file_name", "left").select("file_name", "size_bytes", status.alias("status"))


PART_SCHEMA = "path string, record_no long, xml string, outcome string"
_PART_ARROW = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("xml", pa.string()), ("outcome", pa.string())])
#: What the closing row of a file says; else it names the reason of a failure.
WHOLE = "whole"
EMPTY, CUT_SHORT, MALFORMED = "empty", "cut_short", "malformed"


def article_markup(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The markup of each article of a citation document, in order.

    The whole document is parsed as it streams by, so damage anywhere in it
    raises ExpatError, and an end that comes too early EOFError.  Only the
    current article is held.  External document types are not consulted.
    """
    parser = expat.ParserCreate("UTF-8")
    depth, start, latest, found = 0, None, 0, []
    held, held_from = b"", 0

    def opened(name: str, _: dict) -> None:
        nonlocal depth, start, latest
        latest = parser.CurrentByteIndex
        if depth == 0 and name != "PubmedArticleSet":
            raise expat.ExpatError(f"the root element is {name}")
        if depth == 1 and name == "PubmedArticle":
            start = latest
        depth += 1

    def closed(_: str) -> None:
        nonlocal depth, start, latest
        latest = parser.CurrentByteIndex
        depth -= 1
        if depth == 1 and start is not None:
            # An empty element ends where it begins.
            end = held.index(b">", latest - held_from) + 1 if latest > start else None
            found.append(held[start - held_from : end] if end else b"<PubmedArticle/>")
            start = None

    parser.StartElementHandler, parser.EndElementHandler = opened, closed
    while data := stream.read(chunk):
        # The next tag may have begun in what came before.
        keep = latest if start is None else start
        held, held_from = held[keep - held_from :] + data, keep
        parser.Parse(data)
        yield from found
        found.clear()
    try:
        parser.Parse(b"", True)
    except expat.ExpatError as error:
        raise EOFError("the document ends early") from error


def read_file(path: str, size: int) -> Iterator[dict]:
    """One row per article of a file, then one whose outcome says whether the file is whole."""
    outcome, number = WHOLE, 0
    if size == 0:
        outcome = EMPTY
    else:
        with open_unpacked(path) as source:
            try:
                for xml in article_markup(source):
                    yield {"path": path, "record_no": number, "xml": xml.decode("utf-8")}
                    number += 1
            except EOFError:
                outcome = CUT_SHORT
            except (expat.ExpatError, gzip.BadGzipFile, zlib.error):
                outcome = MALFORMED
    yield {"path": path, "outcome": outcome}


def read_files(files: DataFrame, batch_bytes: int = 1 << 24) -> DataFrame:
    """The articles of citation files (``path`` and ``size_bytes``), as PART_SCHEMA describes.

    Each file is read once, from its start to its end, by one task that holds
    no more than an article and a batch: whether a document is well formed can
    only be told in order.  Paths never pass through the driver.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for row in read_file(file["path"], file["size_bytes"]):
                    rows.append(row)
                    held += len(row.get("xml") or "") + 100
                    if held > batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, _PART_ARROW)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _PART_ARROW)

    # About a file per task, however short their list is.
    tasks = max(1, min(files.count(), 10_000))
    return files.select("path", "size_bytes").repartition(tasks).mapInArrow(read, PART_SCHEMA)


def file_records(parts: DataFrame) -> DataFrame:
    """``read_files`` rows with each article parsed into record fields; closing rows have ``outcome``."""
    name = F.element_at(F.split("path", "/"), -1)
    fields = X.record_fields(F.col("article")) | {"source_file": X.file_stem(name)}
    parsed = parts.withColumn("article", E.parse_article(F.col("xml")))
    return parsed.select("path", name.alias("file_name"), "outcome", *[column.alias(field) for field, column in fields.items()])


def stream_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the citation files landing in ``folder``, with ``list_sources`` columns.  Contents are not read."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return describe_files(reader.option("pathGlobFilter", CITATION_GLOB).load(folder))


def read_articles(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Article rows of the given files: ``path``, ``file_name`` and the parsed
    ``article`` struct (with ``_corrupt_record`` set on damaged elements)."""
    reader = spark.read.format("xml").option("rowTag", "PubmedArticle").schema(X.ARTICLE_SCHEMA)
    for key, value in X.XML_OPTIONS.items():
        reader = reader.option(key, value)
    raw = reader.load(paths)
    article = F.struct("MedlineCitation", "PubmedData", "_corrupt_record")
    path = F.col("_metadata.file_path")
    return raw.select(
        path.alias("path"),
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        article.alias("article"),
    )
