"""Small file-system helpers over the Hadoop ``FileSystem`` API, so paths may be local,
HDFS or an object store, exactly as Spark itself sees them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    modified: int
    is_file: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dir(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Entries directly inside ``folder`` (no recursion); empty if it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        q = st.getPath()
        out.append(FileEntry(q.toString(), q.getName(), st.getLen(), st.getModificationTime(), st.isFile()))
    return sorted(out, key=lambda e: e.name)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files under a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, written the same way however it was given."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def write_text_new(spark: SparkSession, path: str, text: str) -> bool:
    """Publish a new small file, complete or not at all; returns False if ``path`` already exists.

    The text is written to a temporary file beside it, which is then renamed
    without overwriting, so a stop midway leaves no partial file under ``path``.
    """
    jvm = spark.sparkContext._jvm
    folder, _, name = path.rpartition("/")
    scratch = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    fs, p = _fs(spark, scratch)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if exists(spark, path):
        delete_own(spark, scratch)
        return False
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    try:
        context.rename(fs.makeQualified(p), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), options)
    except Py4JJavaError as problem:
        delete_own(spark, scratch)
        if "FileAlreadyExists" in str(problem.java_exception):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this run created itself (never a path that came from a caller)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_line(spark: SparkSession, path: str, size: int = 65536) -> bytes:
    """The first line of a file, line feed included, however long it is."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        line = b""
        while b"\n" not in line and (more := bytes(stream.readNBytes(size))):
            line += more
        return line[: line.find(b"\n") + 1] or line
    finally:
        stream.close()


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (file sources pick up new files in this order)."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, millis, -1)
