"""Parse CSV deliveries of patient records, from files with headers or an archive table with one row per line.

Each line is classified as *header*, *record* or *malformed*. Files are read as text and passed to Spark's CSV
parser with an explicit schema, because ``spark.read.csv`` silently drops blank lines that should be quarantined.
This also lets files, the archive and streams share one parser.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from rarecast.functions.values import parse_number
from rarecast.runtime import repartition_if_small
from rarecast.schema import ATTRIBUTE_FIELDS, ATTRIBUTES, KEY
from rarecast.sources.strict_text import parse_csv_fields

COLUMNS = (KEY, *ATTRIBUTES)
HEADER_LINE = ",".join([KEY, *[field.external_name for field in ATTRIBUTE_FIELDS]])

# Field values that are treated as null.
NULL_MARKERS = ("", "N/A")

HEADER = "header"
RECORD = "record"
MALFORMED = "malformed"

_ID_PATTERN = r"^[0-9]{1,18}\z"


def scanned_file_name() -> Column:
    """Return the URL-decoded ``file_name`` from a file scan's metadata."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def read_lines(spark: SparkSession, path: str, named: bool = False) -> DataFrame:
    """Read CSV files as ``file_name`` and ``line``. If ``named``, take the file name from each line's first field."""
    # Lines end in LF or CRLF. A CR anywhere else is part of a field.
    text_df = spark.read.text(path, lineSep="\n")
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    if not named:
        return text_df.select(scanned_file_name(), line.alias("line"))
    encoded_name = substring_index(value, ",", 1)
    return text_df.select(
        url_decode(encoded_name).alias("file_name"),
        substr(line, length(encoded_name) + 2).alias("line"),
    )


def parse_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse the deliveries at ``path`` into one row per line, with its ``kind`` and typed fields."""
    return parse_lines(repartition_if_small(read_lines(spark, path)))


def restore_files(archive_df: DataFrame, path: str, named: bool = False) -> str:
    """Write archived lines, including headers, as CSV files in the new directory ``path`` and return the path.

    Lines are written without a shuffle. If ``named``, the URL-encoded source file name is prepended to each line
    as an extra field, so source names never become part of an output path.
    """
    line = concat_ws(",", url_encode("file_name"), "line") if named else col("line")
    archive_df.select(line).write.text(path, lineSep="\r\n")
    return path


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and its twelve fields as unquoted strings, converting null markers to null."""
    kind = (
        when(col(KEY).rlike(_ID_PATTERN), RECORD)
        .when(col("line") == HEADER_LINE, HEADER)
        .otherwise(MALFORMED)
    )
    normalized_cols = {
        name: when(~col(name).isin(*NULL_MARKERS), col(name)) for name in ATTRIBUTES
    }
    return parse_csv_fields(lines_df, "line", COLUMNS).withColumns(
        {"kind": kind, **normalized_cols}
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and typed fields. Numbers that cannot be cast to their column type become null."""
    numeric_cols = {
        field.name: parse_number(col(field.name), field.dtype)
        for field in ATTRIBUTE_FIELDS
        if not field.is_text
    }
    return split_fields(lines_df).withColumns(
        {KEY: col(KEY).try_cast("bigint"), **numeric_cols}
    )


def select_records(parsed_df: DataFrame) -> DataFrame:
    """Select the data records from split or parsed lines."""
    return parsed_df.filter(col("kind") == RECORD).drop("kind", "line")


def select_malformed(parsed_df: DataFrame) -> DataFrame:
    """Select the raw malformed lines to quarantine."""
    return parsed_df.filter(col("kind") == MALFORMED).drop("kind", *COLUMNS)
