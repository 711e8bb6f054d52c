"""Small file-system operations through Spark's Hadoop FileSystem.

Used only for table metadata (listing data folders, reading and writing a
commit manifest of a few hundred lines), so that a commit does not start a
Spark job per metadata step.  Data itself is always read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; an error if that is not possible."""
    fs, old = _fs(spark, source)
    if not fs.rename(old, _fs(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``, in one call; none if it is missing."""
    fs, p = _fs(spark, folder)
    return [found.getPath().getName() for found in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` under a temporary name, then rename it into place.

    Fails if ``path`` already exists.  The rename is atomic on HDFS-like
    stores, so readers see either no file or the whole file.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)
