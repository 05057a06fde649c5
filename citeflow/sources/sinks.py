"""Writers: the staged folder, published Parquet tables and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citeflow.schema import RECORD_COLUMNS


def write_staged(records: DataFrame, path: str, staged_at=None, observed=None, by_file: bool = False) -> None:
    """Stage records under ``path``, one partition folder per source stem.

    Dynamic partition overwrite replaces exactly the stems present in
    ``records`` and leaves every other stem untouched, so rerunning a file
    replaces its output and nothing else.  A row without a pmid marks its stem as
    staged without records: it replaces what the stem had, and ``read_staged``
    leaves it out.  ``staged_at`` (a Column) stamps the
    rows; by default the current timestamp is used.
    ``observed`` (an Observation) gets the number of rows written as ``rows``.
    With ``by_file``, each file of a stem (``file_name``) has a folder of its own
    inside the stem's, so only the files written are replaced.  A staged folder
    keeps to one of the two layouts.
    """
    from pyspark.sql import functions as F

    stamp = staged_at if staged_at is not None else F.current_timestamp()
    keys = ["source_file", "file_name"] if by_file else ["source_file"]
    out = records.select(*RECORD_COLUMNS, *keys[1:], stamp.alias("staged_at"))
    # One task, and so one file, per small stem; adaptive execution splits large ones.
    out = out.hint("rebalance", *keys)
    if observed is not None:
        out = out.observe(observed, F.count(F.lit(1)).alias("rows"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_parquet(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Replace the Parquet folder ``path`` with ``df``, in at most ``max_files`` files if given.

    A round-robin ``repartition`` (not ``coalesce``) sets the file count, so the
    stages that compute ``df`` keep their full parallelism and only the final,
    narrow result is redistributed.
    """
    if max_files:
        df = df.repartition(max_files)
    df.write.mode("overwrite").parquet(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "overwrite",
    writers: int = 10,
    batchsize: int = 1000,
) -> None:
    """Write ``df`` to a database table through JDBC.

    ``mode`` is ``overwrite`` (replace the table's contents by truncating it,
    creating it when missing), ``append`` (keep existing rows) or ``errorifexists`` (fail, and
    change nothing, when the table exists).  Connection settings, including
    credentials and the driver class, come only from the caller.
    """
    if mode not in ("overwrite", "append", "errorifexists", "error"):
        raise ValueError(f"unsupported JDBC write mode {mode!r}")
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    if mode == "overwrite":
        # Replace the rows, keep the table: its definition, indexes and grants
        # survive; a missing table is created.
        props.setdefault("truncate", "true")
    df.repartition(writers).write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database table through JDBC."""
    return spark.read.jdbc(url=url, table=table, properties=dict(properties or {}))
