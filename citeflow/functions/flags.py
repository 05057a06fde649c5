"""Presence flags and DOI normalisation used by the completeness report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_present(c: Column | str) -> Column:
    """1 when the text is non-NULL and non-empty, else 0 (spaces count as text)."""
    return F.when(F.length(_as_col(c)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def list_present(c: Column | str) -> Column:
    """1 when the list is non-NULL and holds at least one item, else 0.

    For lists stored as their text form (``'[]'`` when empty) use
    ``list_text_present``."""
    c = _as_col(c)
    return F.when(F.coalesce(F.size(c), F.lit(-1)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def list_text_present(c: Column | str) -> Column:
    """Presence of a list stored as its text form, such as ``"['D000003']"``."""
    return F.when(F.length(_as_col(c)) > 2, F.lit(1)).otherwise(F.lit(0)).cast("int")


def lower_doi(c: Column | str = "doi") -> Column:
    """Lower-cased DOI with NULL read as ''; no other cleaning."""
    return F.lower(F.coalesce(_as_col(c), F.lit("")))


def with_presence_flags(df, mesh_as_text: bool = False):
    """Add has_abstract, has_title, has_mesh and has_year to a record DataFrame."""
    mesh_flag = list_text_present("mesh") if mesh_as_text else list_present("mesh")
    return df.withColumns(
        {
            "has_abstract": text_present("abstract"),
            "has_title": text_present("title"),
            "has_mesh": mesh_flag,
            "has_year": text_present("year"),
        }
    )
