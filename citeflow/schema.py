"""Schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a citation record, in their canonical order.
RECORD_FIELDS = [
    "pmid",
    "mesh",
    "grants",
    "year",
    "journal_issn",
    "journal_title",
    "chemical",
    "doi",
    "title",
    "abstract",
    "date_revised",
]

# A record plus the stem of the file it came from.
RECORD_COLUMNS = RECORD_FIELDS + ["source_file"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("pmid", T.LongType()),
        T.StructField("mesh", T.ArrayType(T.StringType())),
        T.StructField("grants", T.ArrayType(T.StringType())),
        T.StructField("year", T.StringType()),
        T.StructField("journal_issn", T.StringType()),
        T.StructField("journal_title", T.StringType()),
        T.StructField("chemical", T.ArrayType(T.StringType())),
        T.StructField("doi", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("date_revised", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Staged records carry the time their file was staged.
STAGED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("staged_at", T.TimestampType())])

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("pmid", T.LongType()),
        T.StructField("doi", T.StringType()),
        T.StructField("has_abstract", T.IntegerType()),
        T.StructField("has_title", T.IntegerType()),
        T.StructField("has_mesh", T.IntegerType()),
        T.StructField("has_year", T.IntegerType()),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
FLAG_COLUMNS = ["has_abstract", "has_title", "has_mesh", "has_year"]

# Columns that order revisions: all descending, text compared as text.
RANK_COLUMNS = ["date_revised", "source_file", "pmid", "doi"] + FLAG_COLUMNS

ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("xml", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("tail_text", T.StringType()),
    ]
)

FLAT_EXPORT_COLUMNS = [
    "pmid",
    "journal_issn",
    "grants",
    "chemical",
    "pub_year",
    "year",
    "mesh",
    "doi",
    "abstract",
    "title",
]
