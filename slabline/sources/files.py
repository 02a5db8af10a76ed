"""File operations on any Hadoop file system (local, HDFS, object stores),
done through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Delete a path this job created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, recursive)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """The files of a folder that hold data, in order of their names."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and status.getLen() and name.endswith(suffix) and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def write_short_text(spark: SparkSession, path: str, text: str) -> str:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()
    return path


def join_files(spark: SparkSession, parts: list[str], end: str, first: str) -> str:
    """One file of ``parts``, which lie in one folder of this job's, in
    order, followed by the short text ``end``. Its first byte becomes
    ``first``. Returns the file's path.

    A file system that can join files by their blocks, such as HDFS, does so
    without moving their content. Elsewhere the bytes are copied through a
    small buffer."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    folder = parts[0].rpartition("/")[0]
    fs, joined = _fs(spark, f"{folder}/joined")
    sources = [_fs(spark, p)[1] for p in [*parts, write_short_text(spark, f"{folder}/end", end)]]
    stream = fs.open(sources[0])
    begins_right = stream.read() == ord(first)
    stream.close()
    if begins_right:
        rest = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(sources) - 1)
        for i, source in enumerate(sources[1:]):
            rest[i] = source
        try:
            fs.concat(sources[0], rest)
            return sources[0].toString()
        except (UnsupportedOperationException, IllegalArgumentException):
            pass  # this file system cannot, or not with these files
    out = fs.create(joined, True)
    try:
        out.write(bytearray(first.encode()))
        for i, source in enumerate(sources):
            stream = fs.open(source)
            try:
                skip = int(i == 0)
                jvm.org.apache.commons.io.IOUtils.copyLarge(stream, out, skip, fs.getFileStatus(source).getLen() - skip)
            finally:
                stream.close()
    finally:
        out.close()
    return joined.toString()


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` (a file this job wrote) to ``target``, replacing
    an existing file there in one rename."""
    sc = spark.sparkContext
    jvm = sc._jvm
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), sc._jsc.hadoopConfiguration())
    options = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(src, dst, options)
