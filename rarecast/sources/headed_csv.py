"""Read patient CSV files, resolving columns by name from each file's header.

Column order and case do not matter, unknown columns are ignored, and the id and label are optional. Files with
the same header are read together by Spark's CSV source, so quoted fields may contain line breaks.
"""

import csv
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    trim,
    when,
)

from rarecast.operators.cleaning import conform_to_schema
from rarecast.operators.stacking import union_all
from rarecast.schema import ATTRIBUTE_FIELDS, INPUTS, KEY
from rarecast.sources import deliveries
from rarecast.sources.deliveries import COLUMNS, HEADER, MALFORMED, NULL_MARKERS, RECORD

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "columnNameOfCorruptRecord": "line",
}


def parse_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively parse the files at ``path`` into ``file_name``, ``line``, ``kind``, id and attribute columns.

    A line whose field count differs from its header's is malformed and keeps its raw text. Blank lines and
    repeated headers are not records. Missing columns, empty fields, ``N/A`` and numbers that cannot be cast
    become null. Raises ``ValueError`` if a header lacks one of the ten inputs or duplicates a known column.
    """
    files_by_header = _group_files_by_header(spark, path) or {
        deliveries.HEADER_LINE: []
    }
    return union_all(
        _parse_layout(spark, path, header, file_paths)
        for header, file_paths in files_by_header.items()
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by header. Like Spark's own file listing, this collects paths but no records to the driver."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    first_blocks_df = text_df.filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    lines_df = first_blocks_df.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
    )
    headers_df = lines_df.groupBy("file_path").agg(
        min_by("value", "place").alias("header")
    )
    return dict(headers_df.groupBy("header").agg(collect_list("file_path")).collect())


def _parse_layout(
    spark: SparkSession, path: str, header: str, file_paths: list[str]
) -> DataFrame:
    col_names = [name.strip().lower() for name in next(csv.reader([header]))]
    if missing_cols := [name for name in INPUTS if name not in col_names]:
        raise ValueError(
            f"The header of {min(file_paths)} lacks these inputs: {', '.join(missing_cols)}"
        )
    if duplicate_cols := [name for name in COLUMNS if col_names.count(name) > 1]:
        raise ValueError(
            f"The header of {min(file_paths)} repeats these columns: {', '.join(duplicate_cols)}"
        )

    schema = ", ".join(
        [*[f"field_{index} string" for index in range(len(col_names))], "line string"]
    )
    raw_df = spark.read.csv(path, schema, recursiveFileLookup=True, **_CSV_OPTIONS)
    fields = {
        name: col(f"field_{col_names.index(name)}") if name in col_names else lit("")
        for name in COLUMNS
    }
    is_header = reduce(and_, [lower(trim(fields[name])) == name for name in INPUTS])
    untyped_df = raw_df.filter(col("_metadata.file_path").isin(file_paths)).select(
        deliveries.scanned_file_name(),
        "line",
        when(col("line").isNotNull(), MALFORMED)
        .when(is_header, HEADER)
        .otherwise(RECORD)
        .alias("kind"),
        *[
            when(~field.isin(*NULL_MARKERS), field).alias(name)
            for name, field in fields.items()
        ],
    )
    return conform_to_schema(untyped_df, ATTRIBUTE_FIELDS).withColumn(
        KEY, col(KEY).try_cast("bigint")
    )
