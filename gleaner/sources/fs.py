"""Small file-system checks through the Hadoop API of the session, so that
they work on any storage the cluster can write to (HDFS, object stores), and
Arrow's view of the same storage for tasks that read or write files themselves."""

from __future__ import annotations

from pyarrow import ArrowException
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

#: Names that Spark's connectors have for stores which Arrow knows under another.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss"}


def arrow_uri(path: str) -> str:
    scheme, mark, rest = path.partition(":/")
    return f"{SCHEMES.get(scheme, scheme)}{mark}{rest}"


def store_of(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path in Spark's notation, and the path there."""
    return arrow_fs.FileSystem.from_uri(arrow_uri(path))


def arrow_knows(path: str) -> bool:
    try:
        return bool(store_of(path))
    except (ArrowException, OSError):
        return False


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder ([] when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def size(spark: SparkSession, path: str) -> int:
    fs, hpath = _fs(spark, path)
    return int(fs.getFileStatus(hpath).getLen())


def join_parts(spark: SparkSession, header: bytes, folder: str, path: str) -> None:
    """Make the file ``path`` of ``header`` and the part files in ``folder``, which Spark wrote there, and remove these.

    HDFS joins files without reading them; elsewhere their bytes are copied, a buffer at a time."""
    jvm = spark.sparkContext._jvm
    storage, parts = _fs(spark, folder)
    names = sorted((n for n in list_names(spark, folder) if n.startswith("part-")),
                   key=lambda n: (int(n.split("-")[1]), n))
    files = [jvm.org.apache.hadoop.fs.Path(parts, n) for n in names]
    target_storage, target = _fs(spark, path)
    out = target_storage.create(target, False)
    try:
        out.write(header)
        if storage.getScheme() != "hdfs":
            for file in files:
                part = storage.open(file)
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
                part.close()
    finally:
        out.close()
    full = [f for f in files if storage.getFileStatus(f).getLen()]
    if storage.getScheme() == "hdfs" and full:
        array = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(full))
        for i, file in enumerate(full):
            array[i] = file
        storage.concat(target, array)
    storage.delete(parts, True)
