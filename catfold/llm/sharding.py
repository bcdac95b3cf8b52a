"""Places documents into shards by a hierarchical weighted hash tree.

The shards hang in a tree of regions and racks. A document descends it: on each level every
child draws a number from a hash of the document's key and the child's name, scaled by the
child's weight, and the smallest draw wins. A child is therefore chosen in proportion to its
weight, no table of placements is needed, and a changed weight only moves documents into or out
of that child. A new shard comes as a branch of its own, so documents move into it and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catfold.session import run_dir
from catfold.sources.tables import table_path

SHARDS = 24
ROOT = "root"
LEVELS = 3


@dataclass(frozen=True)
class ShardTree:
    """Weights of shards by (region, rack, shard); a branch weighs what its shards weigh."""

    weights: tuple[tuple[str, str, int, float], ...]

    @staticmethod
    def even(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> ShardTree:
        """Racks and regions filled in order, every shard with weight 1."""
        return ShardTree(tuple(
            (f"region{i // (per_rack * racks_per_region)}", f"rack{i // per_rack}", i, 1.0)
            for i in range(shards)))

    def with_shard(self, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, in a region of its own."""
        new = 1 + max((shard for *_, shard, _ in self.weights), default=-1)
        return ShardTree((*self.weights, (f"region-of-{new}", f"rack-of-{new}", new, weight)))

    def children(self) -> dict[str, dict[str, float]]:
        """Names and weights of the children of every branch."""
        out: dict[str, dict[str, float]] = {}
        for region, rack, shard, weight in self.weights:
            for parent, child in ((ROOT, region), (region, rack), (rack, str(shard))):
                branch = out.setdefault(parent, {})
                branch[child] = branch.get(child, 0.0) + weight
        return out


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard (int) of a key, by the key and the tree alone."""
    branches = F.create_map(*(
        part for parent, nodes in tree.children().items()
        for part in (F.lit(parent), F.array(*(F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight"))
                                              for name, weight in nodes.items())))))

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit(ROOT)
    for _ in range(LEVELS):
        node = F.array_min(F.transform(F.element_at(branches, node), draw))["name"]
    return node.cast("int")


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """Adds ``slot``, a gapless number from 0 within each ``group``.

    ``rows`` must be read from written files: the rows of one file are numbered together, and
    the counts of the files in front are added, so no task holds a whole group.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = placed.groupBy(group, "_file").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_file", group).orderBy("_row")
    return (placed.withColumn("_rank", F.row_number().over(within))
            .join(offsets, ["_file", group])
            .withColumn("slot", F.col("_before") + F.col("_rank") - 1)
            .drop("_file", "_row", "_n", "_before", "_rank"))


def assign_shards(docs: DataFrame, tree: ShardTree, work_dir: str) -> DataFrame:
    """Per document its size, checksum, shard, slot in the shard, and its shard after one more
    shard was added (``grown_shard``).

    ``doc_id`` decides the shard, so equal ids share one; rows without id go by their text's
    checksum. ``size`` is the text's UTF-8 bytes (null: none) plus 8 for the id. The
    placements are written to ``work_dir`` once, so a lost executor can't change a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    checksum = F.crc32(text.cast("binary"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), checksum.cast("string")))
    (docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), checksum.alias("text_crc32"),
                 F.lit("key").alias("law"), shard_of(key, tree).alias("shard"),
                 shard_of(key, tree.with_shard()).alias("grown_shard"))
     .write.parquet(work_dir))
    return (numbered(docs.sparkSession.read.parquet(work_dir), "shard")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"))


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Spreads all documents over training shards, and tells where each would go with one more."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return assign_shards(docs, ShardTree.even(shards), run_dir(spark, "document_shards"))
