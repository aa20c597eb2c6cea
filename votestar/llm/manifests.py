"""A Merkle manifest of a dataset: digests that prove each row's part in one root.

Rows are leaves.  In every group they stand by key; runs of eight neighbours
become the digest of their digests, again and again, until one is left, the
group's subroot.  The subroots, by group, give the root in the same way.

The manifest stores which children each digest stands for.  A leaf's proof is
found by going down from the root: the digits of its place name the child to go
on with, and the others on the way are its proof, from the leaf up.  Tree and
descent are worked out in blocks of 8 ** 4 neighbours, each by one task at most,
so a group that holds most rows is spread like all others.

Digests are lower-case hexadecimal SHA-256.  A null group comes before all
others and a null key before all keys; rows with equal keys stand by digest.  An
empty table has no root and no proofs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.common import read_table, stored
from votestar.operators.keys import assign_dense_ids

FAN = 8  # neighbours that share a parent
LEVELS = 4  # of a block
_PROOF = "array<struct<place:int,siblings:array<string>>>"
_BLOCKS = "tree string, place long, size long, digest string, levels int, records array<struct<digest:string,children:array<string>>>"
_RECORDS = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))


def digest_of(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; a
    null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to."""
    side = lambda siblings, start, count: F.array_join(F.slice(siblings, start, count), "")
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(
        side(level["siblings"], F.lit(1), level["place"]), node,
        side(level["siblings"], level["place"] + 1, F.lit(FAN))), 256))


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the input's rows with tree and place.  ``blocks`` and ``top``:
    from the leaves to the subroots and from there to the root, the records of
    every block: digests and the children that they stand for."""

    root: str | None
    leaves: DataFrame
    blocks: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]
    levels: int


def _block(levels: int) -> Column:
    return F.expr(f"place div {FAN ** levels}").alias("block")


def _condensed(nodes: pa.Table, most: int) -> pa.Table:
    """The nodes of one block, up to the digest that stands for all of them."""
    nodes = nodes.sort_by("place")
    digests, size, levels, records = nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py(), 0, []
    while size > 1 and levels < most:
        runs = [digests[i:i + FAN] for i in range(0, len(digests), FAN)]
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records += [{"digest": digest, "children": run} for digest, run in zip(digests, runs)]
        size, levels = -(-size // FAN), levels + 1
    return pa.table({"tree": nodes.column("tree")[:1], "place": [nodes.column("place")[0].as_py() // FAN ** most], "size": [size],
                     "digest": digests, "levels": pa.array([levels], pa.int32()), "records": pa.array([records], _RECORDS)})


def _grown(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """Blocks over ``nodes``, then over their digests, until each tree has one."""
    found: list[DataFrame] = []
    while not found or largest > 1:
        nodes = nodes.select("tree", "place", "size", "digest", _block(levels))
        blocks = nodes.groupBy("tree", "block").applyInArrow(lambda table: _condensed(table, levels), _BLOCKS)
        found.append(stored(blocks, "manifest"))
        nodes, largest = found[-1], -(-largest // FAN ** levels)
    return found


def build_manifest(df: DataFrame, leaf: str = "leaf", key: str = "doc_id", group: str = "lang",
                   levels: int = LEVELS) -> Manifest:
    """The manifest of the rows of ``df``, whose digests are in the column ``leaf``.
    A task works on ``levels`` levels of a tree at a time."""
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    rows = stored(df.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                            F.struct(*(F.col(c) for c in df.columns)).alias("row")), "leaves")
    rows = assign_dense_ids(rows, ["tree", "key", "digest"])
    trees = stored(assign_dense_ids(rows.groupBy("tree").agg(F.min("ID").alias("first"), F.count("*").alias("size")), ["tree"]),
                   "trees")
    count, largest = trees.agg(F.count("*"), F.max("size")).first()
    leaves = rows.join(trees.drop("ID"), "tree").select("tree", (F.col("ID") - F.col("first")).alias("place"), "size", "digest", "row")
    blocks = _grown(leaves, largest or 0, levels)
    subroots = blocks[-1].join(trees.select("tree", "ID"), "tree").select(
        F.lit("").alias("tree"), (F.col("ID") - 1).alias("place"), F.lit(count).alias("size"), "digest", F.col("tree").alias("of"))
    top = _grown(subroots, count, levels)
    root = top[-1].select("digest").first()
    return Manifest(root and root.digest, leaves, blocks, subroots, top, levels)


def _proof_column(proofs: list[list[tuple[int, list[str]]]]) -> pa.Array:
    levels = [level for proof in proofs for level in proof]
    ends = lambda parts: pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
    siblings = [others for _, others in levels]
    others = pa.ListArray.from_arrays(ends(siblings), pa.array([digest for run in siblings for digest in run], pa.string()))
    places = pa.array([place for place, _ in levels], pa.int32())
    return pa.ListArray.from_arrays(ends(proofs), pa.StructArray.from_arrays([places, others], ["place", "siblings"]))


def _descent(wanted: pa.Table, blocks: pa.Table) -> pa.Table:
    """From one block's digest down to each place in ``wanted``."""
    proofs = []
    for block in blocks.to_pylist() if wanted.num_rows else []:
        children = {record["digest"]: record["children"] for record in block["records"]}
        above = [(level["place"], level["siblings"]) for level in block["proof"]]
        for place in wanted.column("place").to_pylist():
            node, way = block["digest"], []
            for level in reversed(range(block["levels"])):
                at, run = place // FAN ** level % FAN, children[node]
                way.append((at, run[:at] + run[at + 1:]))
                node = run[at]
            proofs.append(way[::-1] + above)
    return wanted.drop_columns("block").append_column("proof", _proof_column(proofs))


def _proved(wanted: DataFrame, blocks: list[DataFrame], levels: int, above: DataFrame) -> DataFrame:
    """``wanted`` with the proof of each place; ``above`` has those of the trees."""
    for level in reversed(range(len(blocks))):
        nodes = wanted if level == 0 else blocks[level - 1].select("tree", "place")
        held = blocks[level].join(above.select("tree", "place", "proof"), ["tree", "place"]).withColumnRenamed("place", "block")
        nodes = nodes.withColumn("block", _block(levels))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "block")
        above = nodes.groupBy("tree", "block").cogroup(held.groupBy("tree", "block")).applyInArrow(_descent, f"{schema}, proof {_PROOF}")
    return above


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The input's rows (column ``row``), each with its ``subroot`` and its
    ``proof``: from the leaf up, its place among its neighbours and the digests of
    the others.  ``leaves`` may name some of the manifest's leaves."""
    start = manifest.top[-1].select("tree", "place", F.array().cast(_PROOF).alias("proof"))
    trees = stored(_proved(manifest.subroots, manifest.top, manifest.levels, start), "subroots").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    proofs = _proved((leaves or manifest.leaves).select("tree", "place", "row"), manifest.blocks, manifest.levels, trees)
    return proofs.join(trees.select("tree", "subroot"), "tree").select("row", "subroot", "proof")


def document_manifest(spark: SparkSession, folder: str, levels: int = LEVELS) -> DataFrame:
    """Every document's leaf and proof, and whether its text, changed for a third of
    the documents, still leads to the root."""
    docs = read_table(spark, folder, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", digest_of(*fields, F.col("text")).alias("leaf"),
                         F.when(chosen, digest_of(*fields, lower)).alias("changed"))
    manifest = build_manifest(leaves, levels=levels)
    siblings = F.flatten(F.transform("proof", lambda level: level["siblings"]))
    found = prove(manifest).select("row.*", "subroot", F.lit(manifest.root).cast("string").alias("root"),
                                   F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                                   root_from(F.coalesce("row.changed", "row.leaf"), F.col("proof")).alias("folded_root"))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
