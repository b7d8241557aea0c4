"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> str:
    """Return the paths matching a glob pattern, formatted as ``{path,path}``.

    A single string avoids a Py4J call per path, as a long-running stream creates thousands of them.
    """
    apache = spark._jvm.org.apache
    fs, glob = _get_filesystem_and_path(spark, pattern)
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(glob))
    return apache.commons.lang3.ArrayUtils.toString(paths)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and authority that this session's readers would use."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf).makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. ``target`` must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that this application just created for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
