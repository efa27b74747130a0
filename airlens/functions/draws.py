"""Reproducible random draws computed from row keys.

A draw depends only on (seed, purpose, key columns), never on partitioning or
row order, so reruns, retried tasks and different cluster sizes all agree.
Each use passes its own purpose string, which keeps the draws of different
uses independent of one another.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0
#: Most copies of a row that sampling with replacement may ask for on average.
MAX_POISSON_MEAN = 100


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A value in [0, 1): the first 32 bits of an MD5 over seed, purpose and keys."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_32)


def poisson_cdf(mean: float, tail: float = 1e-16) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) until the tail is negligible.

    The table grows with the mean, so means above ``MAX_POISSON_MEAN`` are refused.
    """
    if not 0 <= mean <= MAX_POISSON_MEAN:
        raise ValueError(f"Poisson mean must lie between 0 and {MAX_POISSON_MEAN}, got {mean}")
    term, k = math.exp(-mean), 0
    cdf = [term]
    while 1.0 - cdf[-1] > tail and (k < mean or term > tail):
        k += 1
        term *= mean / k
        cdf.append(cdf[-1] + term)
    return cdf


def poisson_count(u: Column, mean: float) -> Column:
    """Invert the Poisson CDF at u: the number of copies for one row."""
    cdf = poisson_cdf(mean)
    expr = None
    for k, c in enumerate(cdf):
        expr = F.when(u < F.lit(c), F.lit(k)) if expr is None else expr.when(u < F.lit(c), F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))
