"""Path utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory. A file returns its own name, and a missing path an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def rename_parts(spark: SparkSession, directory: str, suffix: str) -> None:
    """Change the extension of the Spark part files in ``directory`` to ``suffix``, to match their actual format."""
    fs, part_glob = _get_fs_and_path(spark, f"{directory}/part-*")
    for part in (status.getPath() for status in fs.globStatus(part_glob)):
        new_path = spark._jvm.org.apache.hadoop.fs.Path(
            part.getParent(), part.getName().partition(".")[0] + suffix
        )
        if not fs.rename(part, new_path):
            raise OSError(f"{part.toString()} could not be renamed.")


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match ``pattern`` and contain a ``_SUCCESS`` marker, in ascending order."""
    fs, marker_glob = _get_fs_and_path(spark, f"{pattern}/_SUCCESS")
    return sorted(
        marker.getPath().getParent().toString()
        for marker in fs.globStatus(marker_glob) or []
    )
