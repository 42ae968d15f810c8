"""Session helpers: where jobs keep state, and how tables are opened.

Iterative and multi-stage jobs save their state in the folder that the
session names in ``spark.checkpoint.dir``, so a lost executor or a stopped
driver never loses a finished round. A local session with no such folder
gets a private temporary one; a cluster session without it is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for saved rounds and intermediate tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # SparkContext appends a random sub-folder; keep our files beside it.
        return root.rsplit("/", 1)[0]
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a folder "
                "that every executor can reach")
        root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open one Parquet table of a table folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; used to mark a finished round."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file from the driver (a few rows of job state,
    never table data), replacing any file at ``path``."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a short text file written by ``write_small_text``."""
    jvm = spark.sparkContext._jvm
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
