"""Deterministic random numbers derived from a seed and a row id.

Unlike ``rand(seed)``, these do not depend on partitioning or row order, so the values are
reproducible across task retries, cluster sizes and input orderings. ``salt`` keeps draws made for
different purposes independent of each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_sort_key(seed: int, salt: str, id_col: str) -> Column:
    """Return a random 64-bit sort key. Distinct bigint ids get distinct keys."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), id_col)


def uniform(seed: int, salt: str, id_col: str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return F.shiftrightunsigned(random_sort_key(seed, salt, id_col), 11) / float(2**53)


def random_int(bound: int, seed: int, salt: str, id_col: str) -> Column:
    """Return a uniform random integer in ``[0, bound)``."""
    return F.pmod(random_sort_key(seed, salt, id_col), F.lit(bound))


def standard_normal(seed: int, salt: str, id_col: str) -> Column:
    """Return a standard normal random value, using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - uniform(seed, f"{salt} radius", id_col)))
    return radius * F.cos(2 * math.pi * uniform(seed, f"{salt} angle", id_col))
