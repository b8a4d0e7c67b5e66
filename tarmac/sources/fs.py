"""File-system helpers over the Hadoop FileSystem API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm_fs(path: str):
    # the active session is per thread; worker threads of a micro-batch get the running default one
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def exists_path(path: str) -> bool:
    p, fs, _ = _jvm_fs(path)
    return bool(fs.exists(p))


def is_file(path: str) -> bool:
    p, fs, _ = _jvm_fs(path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def size(path: str) -> int:
    """Bytes in all files under ``path``."""
    p, fs, _ = _jvm_fs(path)
    return int(fs.getContentSummary(p).getLength())


def list_dirs(path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs, _ = _jvm_fs(path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files_recursive(path: str) -> list[tuple[str, int]]:
    """(base name, length) of every regular file under ``path``, hidden ones included."""
    p, fs, _ = _jvm_fs(path)
    out: list[tuple[str, int]] = []
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().getName(), int(st.getLen())))
    return out


def replace(src: str, dst: str) -> None:
    """Move the file ``src`` to ``dst`` in one step, in place of a file that lies there."""
    p, fs, jvm = _jvm_fs(src)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = jvm.java.lang.reflect.Array.newInstance(rename.OVERWRITE.getClass(), 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(p, jvm.org.apache.hadoop.fs.Path(dst), options)


def write_text(path: str, text: str) -> None:
    """Write ``text`` to ``path``, replacing it in one step, so that a crash leaves the old or the new text."""
    tmp, fs, _ = _jvm_fs(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace(path + ".tmp", path)


def read_text(path: str) -> str | None:
    """Text of ``path``, or None when it does not exist."""
    p, fs, jvm = _jvm_fs(path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def glob_files(pattern: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time in ms) of regular files matching a glob pattern."""
    p, fs, _ = _jvm_fs(pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    return [(s.getPath().toString(), int(s.getLen()), int(s.getModificationTime())) for s in statuses if s.isFile()]


def ride_files(data_dir: str) -> tuple:
    """Names, sizes and times of the files holding rides, messages and lookups; changes when any of them does."""
    tables = f"{data_dir.rstrip('/')}/{{ride_messages,backfill_rides,map_*}}"
    return tuple(sorted(f for end in (".parquet", ".parquet/*.parquet", "/*.parquet") for f in glob_files(tables + end)))


def rename(src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` within one file system."""
    p, fs, jvm = _jvm_fs(src)
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def mkdirs(path: str) -> None:
    p, fs, _ = _jvm_fs(path)
    fs.mkdirs(p)
