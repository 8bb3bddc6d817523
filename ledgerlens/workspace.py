"""Where the jobs keep their tables, stages and models.

Every path lives under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that any executor can read what another wrote and
so that ``DataFrame.checkpoint()`` can cut long lineages. The setting is read
from the session. Only a local-mode session without the setting gets a fresh
temporary folder of its own; on a cluster the setting is required.

File operations go through the Hadoop FileSystem API, so the same code works on
HDFS, object stores and the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_DIR = "ledgerlens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (a local session without it gets a temporary one).

    The setting is a start-up option, so when it is missing the folder is
    given to the SparkContext instead, which ``checkpoint()`` also uses.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/{_PACKAGE_DIR}/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, replacing it if present."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file written by ``write_text``."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
