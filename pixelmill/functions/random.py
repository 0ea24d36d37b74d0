"""Deterministic sampling and random number generation.

Every value is derived from a hash of a seed and the row's key, so results are independent of row
order, partitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    cos,
    lit,
    ln,
    md5,
    sequence,
    shiftrightunsigned,
    sqrt,
    substring,
    transform,
    xxhash64,
)

SAMPLE_SEED = 42


def sampling_hash(*keys: Column | str, seed: int = SAMPLE_SEED) -> Column:
    """Hash a row to [0, 1) using the first 32 bits of the MD5 of '<seed>:<key>:<key>...'."""
    digest = md5(concat_ws(":", lit(seed), *keys))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2.0**32


def in_sample(fraction: float, *keys: Column | str, seed: int = SAMPLE_SEED) -> Column:
    """Check whether a row is in the sample. A smaller fraction selects a subset of a larger one."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the sample fraction must lie between 0 and 1, not {fraction}"
        )
    return lit(True) if fraction == 1 else sampling_hash(*keys, seed=seed) < fraction


def uniform(seed: int, *keys: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2.0**52


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * ln(uniform(seed, *keys, lit("radius"))))
    return radius * cos(2 * math.pi * uniform(seed, *keys, lit("angle")))


def normal_vector(length: int, seed: int, *keys: Column | str) -> Column:
    """Generate an array of independent standard normal samples."""
    indices = sequence(lit(0), lit(length - 1))
    return transform(indices, lambda i: standard_normal(seed, *keys, i))
