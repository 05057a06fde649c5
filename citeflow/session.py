"""Session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them.  Where it names none, they go to the
warehouse folder, unless that lies on the disk of one machine of a cluster.
``remove_steps`` deletes the intermediate tables once results are saved.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (latest revisions, arrival keys) kept on local disk by
    # RocksDB and checkpointed, rather than held in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Intermediate tables of this process lie in a folder of this name.
_RUN = uuid.uuid4().hex


def build_session(app_name: str = "citeflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and published tables.

    That is ``spark.checkpoint.dir``, else the parent of the context's
    checkpoint folder, else the session's warehouse folder.  On a cluster a
    warehouse on local disk is refused, as other machines don't see it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
        if value:
            # getCheckpointDir returns a per-application child folder.
            value = posixpath.dirname(value.rstrip("/"))
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir")
        if value.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpointing uses the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(base, "checkpoints"))
    return base


def folder_key(folder: str) -> str:
    """A short stable name for an input folder, for per-archive outputs."""
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` appends a fresh run id."""
    pieces = [shared_dir(spark), "citeflow", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return posixpath.join(*pieces)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write df under the shared folder and read it back.

    This cuts the lineage: a lost executor costs no earlier step, and later
    plans see the table's true size.  The table stays until ``remove_steps``.
    """
    path = work_path(df.sparkSession, "steps", _RUN, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(spark: SparkSession, path: str):
    """The path and its file system as Spark sees them."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark can read."""
    located, store = _located(spark, path)
    return store.exists(located) and store.getFileStatus(located).isDirectory()


def remove_steps(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has written.

    Call it when results are saved: a DataFrame that a job returned may still
    read them.
    """
    located, store = _located(spark, work_path(spark, "steps", _RUN))
    store.delete(located, True)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was ever written there; other errors are no empty table."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
