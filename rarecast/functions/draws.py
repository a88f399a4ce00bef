"""Deterministic random sampling based on a hash of each row's key.

Unlike ``rand`` and ``sample``, these expressions do not depend on partitioning or row order, so results are
reproducible across task retries, cluster sizes and reruns.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from rarecast.functions.bins import count_edges_below

MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *key_cols: str) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Each ``salt`` gives an independent random stream."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(key_hash, 64 - MANTISSA_BITS) / float(2**MANTISSA_BITS)


def poisson_from_uniform(uniform_sample: Column, mean: float) -> Column:
    """Convert a uniform sample to a Poisson count using inverse transform sampling."""
    if mean < 0:
        raise ValueError(f"A Poisson mean cannot be negative: {mean}")
    if mean == 0:
        return lit(0)
    # Truncate the support: the probability of counts outside this range is below the uniform sample's resolution.
    half_width = 9 * math.sqrt(mean) + 20
    support = range(max(0, math.floor(mean - half_width)), math.ceil(mean + half_width))
    pmf = np.exp(
        [count * math.log(mean) - mean - math.lgamma(count + 1) for count in support]
    )
    return (
        count_edges_below(uniform_sample, np.cumsum(pmf / pmf.sum())[:-1])
        + support.start
    )
