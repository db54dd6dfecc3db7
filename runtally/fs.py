"""Small file-system helpers over Hadoop's FileSystem API (local, HDFS or object store)."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Looked up once: finding a class by its name takes a call for each of its packages."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    jpath = _path_class(spark.sparkContext._jvm)(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``, sorted; none if it does not exist."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    found = fs.listStatus(jpath)
    if len(found) < 50:
        return sorted(status.getPath().getName() for status in found)
    # All paths come in one answer of the JVM: an output may hold an hourly folder for every hour of many years.
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found)
    plain = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(paths))
    jvm.java.lang.System.arraycopy(paths, 0, plain, 0, len(paths))
    joined = jvm.org.apache.hadoop.util.StringUtils.join("\0", jvm.java.util.Arrays.asList(plain))
    return sorted(path.rpartition("/")[2] for path in joined.split("\0"))


def total_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files below ``folder`` together."""
    fs, jpath = _fs(spark, folder)
    return fs.getContentSummary(jpath).getLength()


def move_into(spark: SparkSession, source: str, target: str, moved: list[str]) -> None:
    """Move the files or folders ``moved`` from folder ``source`` to folder ``target``, where none of them exists yet."""
    fs, jsource = _fs(spark, source)
    path = _path_class(spark.sparkContext._jvm)
    jtarget = path(target)
    for name in moved:
        if not fs.rename(path(jsource, name), path(jtarget, name)):
            raise OSError(f"could not move {source}/{name} to {target}")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    jdst = _path_class(spark.sparkContext._jvm)(dst)
    if fs.exists(jdst):
        raise FileExistsError(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def pending_path(final_path: str) -> str:
    """A hidden sibling of ``final_path`` to write into before committing by rename."""
    final_path = final_path.rstrip("/")
    parent, _, name = final_path.rpartition("/")
    return f"{parent}/.{name}.pending-{uuid.uuid4().hex[:12]}"
