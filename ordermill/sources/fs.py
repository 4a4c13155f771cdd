"""File-system operations through Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Remove a folder this job created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, True))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder a new name, which must be free; readers see all of it at once."""
    fs, p = _fs_path(spark, path)
    target = _fs_path(spark, new_path)[1]
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(p, target):
        raise OSError(f"cannot rename {path} to {new_path}")
