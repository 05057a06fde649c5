"""Reading the archive's tables from a folder of Parquet files.

An archive folder holds one Parquet dataset per table: ``staged_citations``
(records already staged), ``citation_records`` (raw XML elements of update
files) and ``source_files`` (the listing of the input folder).  Reads use
fixed schemas so no footer sampling or inference happens, and Catalyst prunes
columns and pushes filters into the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.schema import ELEMENT_SCHEMA, LISTING_SCHEMA, STAGED_SCHEMA

STAGED = "staged_citations"
ELEMENTS = "citation_records"
LISTING = "source_files"

_SCHEMAS = {STAGED: STAGED_SCHEMA, ELEMENTS: ELEMENT_SCHEMA, LISTING: LISTING_SCHEMA}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside an archive folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of an archive folder, with its fixed schema when known."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read every staged output under ``path`` as one table with the staged schema.

    Works for a single Parquet file and for a folder partitioned by
    ``source_file``, and in it perhaps by file; the stem is recovered from the
    folder names.  Rows without a pmid are no records (see ``write_staged``).
    """
    return spark.read.schema(STAGED_SCHEMA).parquet(path).filter("pmid IS NOT NULL").select(*STAGED_SCHEMA.names)


#: A quoted item of a list's text form; double quotes stand around items with an apostrophe.
_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
#: An escape inside an item, or the text up to the next one.
_PIECE = r"(?s)\\x[0-9a-f]{2}|\\u[0-9a-f]{4}|\\U[0-9a-f]{8}|\\.|[^\\]++"


def _unescaped(piece: Column) -> Column:
    sign = F.substring(piece, 2, 1)
    code = F.lpad(F.substring(piece, F.lit(3), F.length(piece)), 8, "0")
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(F.length(piece) > 2, F.decode(F.unhex(code), "UTF-32"))
        .otherwise(F.translate(sign, "nrt", "\n\r\t"))
    )


def list_text_to_array(text: Column) -> Column:
    """Parse a list stored as its text form (``"['D1', 'D2']"``, ``'[]'``) into
    an array of its quoted items, escaped characters included.  Items that are
    ``None`` are left out; NULL gives an empty list."""

    def content(item: Column) -> Column:
        inner = F.substring(item, F.lit(2), F.length(item) - 2)
        pieces = F.transform(F.regexp_extract_all(inner, F.lit(_PIECE), F.lit(0)), _unescaped)
        return F.when(F.contains(inner, F.lit("\\")), F.array_join(pieces, "")).otherwise(inner)

    items = F.transform(F.regexp_extract_all(text, F.lit(_QUOTED), F.lit(0)), content)
    return F.coalesce(items, F.array().cast("array<string>"))


def with_lists(staged: DataFrame) -> DataFrame:
    """Staged records whose lists are stored as text, in the staged schema."""
    return staged.withColumns({name: list_text_to_array(F.col(name)) for name in ("mesh", "grants", "chemical")}).select(*STAGED_SCHEMA.names)


def read_text_list_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read staged files whose lists were stored as text, one file per input
    file, into the staged schema.

    Such files carry ``PMID`` and ``journal_ISSN`` column names, lists as their
    text form, and no stem column: the stem is taken from each file's name (up
    to the first dot).  ``staged_at`` is the file's modification time.
    """
    raw = spark.read.parquet(path)
    cols = {c.lower(): c for c in raw.columns}

    def col(name):
        return F.col(cols[name]) if name in cols else F.lit(None)

    name = F.element_at(F.split(F.col("_metadata.file_name"), "/"), -1)
    return raw.select(
        col("pmid").cast("bigint").alias("pmid"),
        list_text_to_array(col("mesh").cast("string")).alias("mesh"),
        list_text_to_array(col("grants").cast("string")).alias("grants"),
        col("year").cast("string").alias("year"),
        col("journal_issn").cast("string").alias("journal_issn"),
        col("journal_title").cast("string").alias("journal_title"),
        list_text_to_array(col("chemical").cast("string")).alias("chemical"),
        col("doi").cast("string").alias("doi"),
        col("title").cast("string").alias("title"),
        col("abstract").cast("string").alias("abstract"),
        col("date_revised").cast("string").alias("date_revised"),
        F.substring_index(name, ".", 1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("staged_at"),
    )


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGED)


def elements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ELEMENTS)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING)
