"""Comparing all members of groups of any size, in blocks of bounded size.

A group is cut into blocks, and every pair of blocks becomes a task group of its
own. So each pair of members meets exactly once, and no task holds a large group.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def pair_blocks(members: DataFrame, keys: list[str], spread: Column, rows: int = BLOCK_ROWS) -> DataFrame:
    """Members of groups of two or more, once for each pair of blocks they take part in.

    Adds ``_low`` and ``_high``, the numbers of the two blocks, and ``_block``, the
    member's own. ``spread`` is a hash that deals members to blocks evenly.
    """
    sizes = members.groupBy(*keys).agg(F.ceil(F.count("*") / rows).alias("_blocks"), F.count("*").alias("_size")).where("_size > 1").drop("_size")
    own = members.join(sizes, keys).withColumn("_block", F.pmod(spread, F.col("_blocks")))
    other = own.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return other.withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other")}).drop("_blocks", "_other")


def forest(n: int, linked: Callable[[slice], np.ndarray], left: np.ndarray, step: int = 256) -> np.ndarray:
    """For each of ``n`` members the smallest number it is connected to.

    ``linked(part)`` tells for a part of ``left`` (numbers of members) which of all members each links to.
    """
    label = np.arange(n)
    for at in range(0, len(left), step):
        part = slice(at, at + step)
        matches = linked(part)
        for i in np.flatnonzero(matches.any(axis=1)):
            found = np.unique(np.append(label[matches[i]], label[left[at + i]]))
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
    return label
