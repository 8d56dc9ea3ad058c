"""Sharding by a hierarchical weighted hash tree: region, rack, shard.

At each level a row draws one of its node's children by a hash of the row's key and the child, in
proportion to their weights (the sum of the shards below). A draw depends on nothing
else, so a changed weight only moves rows into or out of the subtrees that hold it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of a shard that rows are numbered in, so that no task holds a whole shard.
SLICES = 2048

# Two regions of two racks with four equal shards each.
TREE = {f"region {r}": {f"rack {r}.{k}": {8 * r + 4 * k + s: 1.0 for s in range(4)} for k in range(2)} for r in range(2)}
# One more shard comes with a rack and region of its own: rows then move nowhere else.
GROWN = TREE | {"region 2": {"rack 2.0": {16: 1.0}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _levels(tree: Mapping) -> list[dict[str, list[tuple[str, float]]]]:
    """Per level, each node's children with their weights; the root's name is empty."""
    levels, nodes = [], {"": tree}
    while nodes:
        levels.append({name: [(str(child), _weight(below)) for child, below in node.items()]
                       for name, node in nodes.items()})
        nodes = {str(child): below for node in nodes.values() for child, below in node.items()
                 if isinstance(below, Mapping)}
    return levels


def _draw(key: Column, children: Column) -> Column:
    """Weighted choice: each child waits for a time drawn at its rate, and the first one wins."""
    def wait(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("wait"), child["name"].alias("name"))

    return F.array_min(F.transform(children, wait))["name"]


def shard_of(key: Column, tree: Mapping) -> Column:
    """The shard (an integer leaf of ``tree``) of a key. ``tree`` maps names to subtrees and shards to weights.

    All leaves lie at one depth, names are unique, and weights are positive. A null key counts as one value.
    """
    node = F.lit("")
    for level in _levels(tree):
        nodes = [F.struct(F.lit(n).alias("node"), F.array(*[
            F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in children]).alias("children"))
            for n, children in level.items()]
        table = F.map_from_entries(F.array(*nodes))
        node = _draw(key, F.element_at(table, node))
    return node.cast("int")


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``slot``, a gapless number from 0 within each ``group``, alike in every run.

    Rows are numbered in hash slices by ``order``, which then follow one another, so that a
    group of any size is spread over many tasks.
    """
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(SLICES)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n")) \
        .select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    return rows.withColumn("_rank", rank).join(starts, [group, "_slice"]) \
        .withColumn("slot", F.col("_start") + F.col("_rank") - 1).drop("_slice", "_start", "_rank")


def shards(docs: DataFrame, tree: Mapping = TREE, grown: Mapping = GROWN, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The shard of every document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    The id alone decides, so ``law`` is ``key``. ``size`` is the text's length in UTF-8 bytes plus one, and
    a null text counts as empty. ``slot`` numbers a shard's documents from 0; ``grown_shard`` is
    the shard under the tree ``grown``. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    placed = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), shard_of(F.col(id_col), tree).alias("shard"),
                         shard_of(F.col(id_col), grown).alias("grown_shard"))
    return numbered(placed, "shard", "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        "grown_shard")
