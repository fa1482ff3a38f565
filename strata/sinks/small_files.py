"""Single files on Hadoop's file systems, wherever Spark can write: small texts, names and moves."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    """The JVM's path object and its file system."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(context._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, also where the session's settings imply that."""
    found, files = _path(spark, path)
    return files.makeQualified(found).toString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The file's text, or None if there is no such file."""
    found, files = _path(spark, path)
    if not files.exists(found):
        return None
    stream = files.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` beside ``path``, then rename it over ``path`` in one step, so that readers see the old or the new text."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    target, files = _path(spark, path)
    written = _path(spark, f"{path}.{uuid.uuid4().hex}")[0]
    stream = files.create(written, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(written), files.makeQualified(target), options)


def put_in_place(spark: SparkSession, written: str, path: str) -> str | None:
    """Rename the folder ``written`` to ``path``; what ``path`` held is kept beside it, under the name returned."""
    new, files = _path(spark, written)
    target, earlier = _path(spark, path)[0], None
    if files.exists(target):
        earlier = f"{path.rstrip('/')}.earlier-{uuid.uuid4().hex[:12]}"
        if not files.rename(target, _path(spark, earlier)[0]):
            raise FileExistsError(f"can't set {path} aside")
    if not files.rename(new, target):
        if earlier:
            files.rename(_path(spark, earlier)[0], target)
        raise FileExistsError(f"can't put {written} in place of {path}")
    return earlier


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    found, files = _path(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(found) if s.isDirectory()) if files.exists(found) else []


def matching(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Those of ``patterns`` (paths with optional wildcards) that match anything."""
    found = []
    for pattern in patterns:
        path, files = _path(spark, pattern)
        if len(files.globStatus(path) or []):
            found.append(pattern)
    return found
