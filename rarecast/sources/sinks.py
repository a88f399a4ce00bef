"""Writers for job outputs. Each task writes its own part file, and existing data is never deleted.

An output is a directory of numbered versions. A rerun adds a new version, which becomes current once Spark writes
its ``_SUCCESS`` marker. A failed write therefore leaves the current version intact, and readers are unaffected.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from rarecast.runtime import map_concurrently
from rarecast.sources import files

VERSION_GLOB = "version-*"

_VERSION_PATTERN = re.compile("version-([0-9]{8})")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use a nullValue that never occurs in the data, so only unquoted empty fields are null and "" stays an empty string.
_LOSSLESS_READ_OPTIONS = {"nullValue": "\0", "multiLine": True, "mode": "FAILFAST"}


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version, or ``path`` itself if there is none."""
    return max(files.list_committed_dirs(spark, f"{path}/{VERSION_GLOB}"), default=path)


def read_output(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the current version of a job's output table, or an unversioned Parquet table."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        resolve_current_version(spark, path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a Parquet table and return a DataFrame that reads it back."""
    version_dir = _next_version_path(df.sparkSession, path)
    df.write.parquet(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``output_dir/<name>`` and return DataFrames that read them back, by name."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with headers and return a DataFrame that reads them back, preserving precision and whitespace."""
    version_dir = _next_version_path(df.sparkSession, path)
    df.write.csv(version_dir, **_CSV_OPTIONS)
    return df.sparkSession.read.csv(
        version_dir, df.schema, **_CSV_OPTIONS, **_LOSSLESS_READ_OPTIONS
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, including null fields."""
    df.write.json(_next_version_path(df.sparkSession, path), ignoreNullFields=False)


def _next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next version's path, counting uncommitted versions. Raise if ``path`` has non-version entries."""
    matches = [
        _VERSION_PATTERN.fullmatch(name) for name in files.list_names(spark, path)
    ]
    if not all(matches):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it will not be replaced."
        )
    return (
        f"{path}/version-{max((int(match[1]) for match in matches), default=0) + 1:08d}"
    )
