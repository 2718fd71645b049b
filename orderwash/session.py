"""Session helpers: scratch folders and lineage cuts.

Jobs that write intermediate or staged files need a folder every executor can
reach.  It comes from the session: ``orderwash.work.dir`` if set, else a
subfolder of ``spark.checkpoint.dir``.  Only a local-mode session may fall
back to a fresh temporary folder on the machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "orderwash.work.dir"
# A writer holds one row group in memory, and tables of whole texts have wide rows.
ROW_GROUP_BYTES = 32 << 20
# Tables written since the innermost `settle` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session; a local session gets one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderwash-ckpt-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the checkpoint folder.

    The plan runs once; the table read back has a short lineage and real size
    statistics, so later joins can be planned (and broadcast) on its actual
    size, and a lost executor only costs re-reading files.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    written = _written.get()
    if written is not None:
        written.append(path)
    return spark.read.parquet(path)


def settle(build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build`` as a table, without the tables that ``build`` wrote on the way.

    Long jobs cut their lineage many times, and each cut is a copy of the data.
    Only the returned DataFrame may be used afterwards: others that were made
    inside ``build`` may have lost their files.
    """
    written: list[str] = []
    token = _written.set(written)
    try:
        result = build()
    finally:
        _written.reset(token)
    kept = cut_lineage(result)
    context = kept.sparkSession.sparkContext
    for table in written:
        path = context._jvm.org.apache.hadoop.fs.Path(table)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return kept


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder for one job's outputs."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if ckpt:
            base = ckpt.rstrip("/") + "/orderwash-work"
        elif _is_local(spark):
            base = tempfile.mkdtemp(prefix="orderwash-work-")
        else:
            raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
