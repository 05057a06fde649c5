"""Which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the identifier, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_rows(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About `most` rows of a larger table, the same ones at each run."""
    share = most / max(1, rows.count())
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else rows
