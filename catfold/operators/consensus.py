"""One label per item from several sources that err, each weighed by how reliable it proves.

No source is taken as the truth, except for items whose label is known. Expectation-maximisation takes turns: from
the sources' error rates follow the chances of each item's labels, and from these the
error rates. A source gets a rate for each pair of true and given label, so one that is good at one category and
poor at another counts accordingly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Imagined items per source and true label that keep rates off 0: this many right, as many spread over all labels.
PRIOR_ITEMS = 1.0
ROUNDS, CHANGE = 15, 1e-3


@dataclass
class Reliability:
    """``given[s, l, t]`` is the chance that source s gives label l to an item of label t, and ``share[t]``
    the share of items with label t."""

    sources: list[str]
    given: np.ndarray
    share: np.ndarray

    def chances(self, item: np.ndarray, source: np.ndarray, label: np.ndarray, known: np.ndarray) -> np.ndarray:
        """The chance of each label per item, from votes as (item, source, label); certain where
        the label is ``known`` (else below 0)."""
        score = np.tile(np.log(self.share), (len(known), 1))
        np.add.at(score, item, np.log(self.given)[source, label])
        score = np.exp(score - score.max(1, keepdims=True))
        certain = np.flatnonzero(known >= 0)
        score[certain] = 0
        score[certain, known[certain]] = 1
        return score / score.sum(1, keepdims=True)

    def table(self, spark: SparkSession, labels: list[str]) -> DataFrame:
        """Per source and label, how often the source names it where it is right."""
        rows = [(s, label, float(self.given[i, t, t])) for i, s in enumerate(self.sources) for t, label in enumerate(labels)]
        return spark.createDataFrame(rows, "source string, label string, reliability double")


def _votes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    votes = batch["votes"]
    item = np.repeat(np.arange(len(batch)), votes.value_lengths().to_numpy())
    source, label = (part.to_numpy() for part in votes.flatten().flatten())
    return item, source, label, batch["known"].fill_null(-1).to_numpy()


def with_votes(votes: DataFrame, known: DataFrame, sources: list[str]) -> DataFrame:
    """Per item its ``votes``, an array of (source, label_id) with sources by number, and its ``known`` label."""
    number = F.array_position(F.array(*map(F.lit, sources)), F.col("source")).cast("int") - 1
    return (votes.groupBy("item").agg(F.sort_array(F.collect_list(F.struct(number.alias("source"), F.col("label_id").cast("int").alias("label")))).alias("votes"))
            .join(known.select("item", F.col("label_id").cast("int").alias("known")), "item", "left"))


def learn_reliability(items: DataFrame, sources: list[str], n_labels: int) -> Reliability:
    """Learns from ``items`` (see ``with_votes``), whose number only counts per distinct set of votes.

    Each round is one pass over these sets. A task returns sums of a fixed size. The first rates come from the items
    with a known label alone; from equal ones it takes many more rounds to get to the same end.
    """
    spark, shape = items.sparkSession, (len(sources), n_labels, n_labels)
    sets = items.groupBy("votes", "known").agg(F.count("*").alias("n")).checkpoint(eager=True)
    right = np.tile(np.eye(n_labels) + 1 / n_labels, (len(sources), 1, 1)) * PRIOR_ITEMS
    now = Reliability(sources, right / right.sum(1, keepdims=True), np.full(n_labels, 1 / n_labels))
    for turn in range(ROUNDS + 1):
        def expected(batches: Iterator[pa.RecordBatch], now: Reliability = now, all_items: bool = turn > 0) -> Iterator[pa.RecordBatch]:
            given, share = np.zeros(shape), np.zeros(n_labels)
            for batch in batches:
                item, source, label, known = _votes(batch)
                counted = batch["n"].to_numpy() * (all_items | (known >= 0))
                weight = now.chances(item, source, label, known) * counted[:, None]
                np.add.at(given, (source, label), weight[item])
                share += weight.sum(0)
            sums = np.concatenate([given.ravel(), share])
            yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums)], ["i", "x"])

        sums = sets.mapInArrow(expected, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").toPandas()["x"].to_numpy()
        given = sums[:-n_labels].reshape(shape) + right
        share = sums[-n_labels:] + PRIOR_ITEMS
        after = Reliability(sources, given / given.sum(1, keepdims=True), share / share.sum())
        moved = np.abs(after.given - now.given).max()
        now = after
        if turn > 0 and moved < CHANGE:
            break
    return now


def agreed_labels(items: DataFrame, reliability: Reliability) -> DataFrame:
    """Per item its likeliest ``label_id`` (the first of equals) and the ``confidence`` in it."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = reliability.chances(*_votes(batch))
            yield pa.record_batch([batch["item"], pa.array(chances.argmax(1), pa.int32()), pa.array(chances.max(1, initial=0.0))],
                                  ["item", "label_id", "confidence"])

    return items.mapInArrow(decide, f"item {items.schema['item'].dataType.simpleString()}, label_id int, confidence double")
