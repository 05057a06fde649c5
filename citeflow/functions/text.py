"""Text helpers for XML-derived strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks the start of a text run that the XML reader would take for blank. The
# mark's first character may occur in texts, where another one follows it.
_MARK = "\ue000"
_RUN_START = _MARK + "\ue001"
_MARK_ITSELF = _MARK + "\ue002"

# White space, comments and instructions before a root element.
_PROLOG = r"(?s)^(?:[ \t\r\n]++|<\?.*?\?>|<!--.*?-->)++"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def protect_text_runs(xml: Column) -> Column:
    """An XML element in which no run of text looks blank.

    Spark's XML reader drops text runs made only of white space, so in
    ``A <i>x</i> <i>y</i> B`` the space between the two ``i`` elements would be
    lost from the title's own text.  Every run that begins with white space or
    a reference gets a mark in front, which ``own_text`` removes again.
    """
    element = F.regexp_replace(F.replace(xml, F.lit(_MARK), F.lit(_MARK_ITSELF)), _PROLOG, "")
    return F.regexp_replace(element, r"(>|<!\[CDATA\[)(?=[ \t\r\n&])", "$1" + _RUN_START)


def own_text(runs: Column) -> Column:
    """An element's own text: its text runs (``_VALUE`` array) joined with no
    separator, with outer white space removed.  NULL when the element or its
    runs are missing."""
    joined = F.replace(F.array_join(runs, ""), F.lit(_RUN_START), F.lit(""))
    return strip_ws(F.replace(joined, F.lit(_MARK_ITSELF), F.lit(_MARK)))


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)
