"""A train/test split by groups: all rows of a group land on the same side, classes keep their shares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups are dealt into this many buckets, each of which is tested as a whole or not at all.
BUCKETS = 4096
#: Classes of at least this many rows count in full when buckets are chosen.
FULL_WEIGHT = 100


def choose_buckets(counts: np.ndarray, test_share: float) -> list[int]:
    """The rows of ``counts`` (rows per bucket and class) whose sum comes closest to
    ``test_share`` of every class and of all rows together. A class of few rows, whose share
    can't be exact, counts for less.

    Starts without any and moves one bucket in or out until none helps, each time the one that helps
    most for its size: a very large group, taken early, would leave no room for better ones.
    """
    counts = np.hstack([counts, counts.sum(axis=1, keepdims=True)])
    totals = counts.sum(axis=0)
    shares = counts / np.maximum(totals, FULL_WEIGHT)
    sizes = (shares ** 2).sum(axis=1)
    side = np.ones(len(counts))  # 1: moving the bucket adds it to the test rows, -1: takes it away
    excess = -test_share * shares.sum(axis=0)
    while True:
        change = sizes + 2 * side * (shares @ excess)
        best = int((change / np.sqrt(sizes + 1e-12)).argmin())
        if change[best] > -1e-12:
            return np.flatnonzero(side < 0).tolist()
        excess += side[best] * shares[best]
        side[best] = -side[best]


def split_by_group(df: DataFrame, label: str, group: str, key: str, test_share: float = 0.2,
                   buckets: int = BUCKETS) -> DataFrame:
    """Adds ``split`` ('train' or 'test'), the same for all rows of a ``group``; a row without
    group is one of its own, known by ``key``.

    Only the class counts of the hashed buckets reach the driver, a table whose size doesn't depend
    on the data. The same rows give the same split in any order and partitioning.
    """
    own = F.when(F.col(group).isNull(), F.col(key))
    bucket = F.pmod(F.xxhash64(group, own), F.lit(buckets)).cast("int")
    found = df.groupBy(bucket.alias("bucket"), F.col(label).alias("label")).count().collect()
    place = {c: i for i, c in enumerate(sorted({r["label"] for r in found}))}
    counts = np.zeros((buckets, len(place)))
    for r in found:
        counts[r["bucket"], place[r["label"]]] = r["count"]
    return df.withColumn("split", F.when(bucket.isin(choose_buckets(counts, test_share)), "test").otherwise("train"))
