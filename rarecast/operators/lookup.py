"""Join to a lookup table of fitted values that is usually, but not always, small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, pmod, struct, xxhash64

BROADCAST_BYTES = 32 * 2**20
N_SALT_BUCKETS = 4096

_BYTES_PER_COLUMN = 16


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in bytes as its length when cast to a string, plus a fixed overhead per column."""
    return octet_length(
        struct(*table.columns).cast("string")
    ) + _BYTES_PER_COLUMN * len(table.columns)


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    n_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``table``, which must have one row per join key. Its size is estimated unless ``n_bytes`` is given.

    A small table is broadcast. Otherwise rows are salted with a hash of their content to spread skewed keys
    across tasks, and each lookup row is replicated only for the salt values that occur with its key.
    """
    join_keys = list(join_keys)
    if n_bytes is None:
        n_bytes = table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    if n_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(table), join_keys, "left")
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(N_SALT_BUCKETS)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(table, join_keys)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")
