"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs.

Rows are the leaves of one tree per source, whose top digests are the leaves
of a last tree.  A node's digest covers those of its up to three children.
Nodes are stored by content: each record maps a digest to its children's
digests.  A proof is read by descending from the root, taking the child that
the leaf's rank names in base 3 and noting the others.

Records of four levels lie together in one bundle, so a tree of n leaves takes
log(n, 81) joins, each over 81 times fewer rows than the one below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versadoc.llm.common import fixed, stored
from versadoc.operators.ordered import ordinal

FANOUT, LEVELS = 3, 4
BUNDLE = FANOUT**LEVELS
_RECORD = pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))])
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' texts, each led by its length in bytes; ``-`` stands for null."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def _digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def bundle_records(nodes: list[str], whole: bool) -> tuple[str, int, dict[str, list[str]]]:
    """Top digest, levels and records above up to 81 neighbouring ``nodes``.

    ``whole`` says that these are all nodes of the tree, which then ends with
    the first single node; a part of a larger tree always has four levels.
    """
    records, levels = {}, 0
    while len(nodes) > 1 or (levels < LEVELS and not whole):
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        nodes = [_digest(run) for run in runs]
        records.update(zip(nodes, runs, strict=True))
        levels += 1
    return nodes[0], levels, records


def descend(top: str, levels: int, records: dict[str, list[str]], rank: int) -> tuple[str, list[dict[str, str]]]:
    """The node below ``top`` that ``rank`` names, and the digests before and after the path at each level, lowest first."""
    path = []
    for level in reversed(range(levels)):
        run, digit = records[top], rank // FANOUT**level % FANOUT
        path.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1 :])})
        top = run[digit]
    return top, path[::-1]


class Manifest:
    """Trees over the rows of ``leaves`` (tree, rank from 0, digest), stored under ``path``."""

    def __init__(self, leaves: DataFrame, path: str):
        self.path, self.spark = path, leaves.sparkSession
        self.heights, roots, step = 0, [], leaves
        while True:
            # Stored, so that Spark knows how few trees there are and leaves the rows of a large one where they are.
            sizes = stored(step.groupBy("tree").agg(F.count(F.lit(1)).alias("size")))
            step = fixed(step.join(sizes, "tree").select("tree", "rank", "digest", "size"))
            roots.append(step.where("size = 1").select("tree", "digest", F.lit(self.heights).alias("height")))
            if step.where("size > 1").isEmpty():
                break
            self._bundle(step.where("size > 1")).write.parquet(self._folder(self.heights))
            step = self._bundles(self.heights).select("tree", F.col("bundle").alias("rank"), "digest")
            self.heights += 1
        self.roots = roots[0]
        for more in roots[1:]:
            self.roots = self.roots.union(more)

    def _folder(self, height: int) -> str:
        return f"{self.path}/height={height}"

    def _bundles(self, height: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(height))

    def _bundle(self, step: DataFrame) -> DataFrame:
        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                built = [bundle_records([n["digest"] for n in nodes], size <= BUNDLE) for nodes, size in zip(batch["nodes"].to_pylist(), batch["size"].to_pylist(), strict=True)]
                records = [[{"digest": d, "children": run} for d, run in found.items()] for _, _, found in built]
                yield pa.RecordBatch.from_arrays(
                    [batch["tree"], batch["bundle"], pa.array([b[0] for b in built], pa.string()), pa.array([b[1] for b in built], pa.int32()), pa.array(records, pa.list_(_RECORD))],
                    ["tree", "bundle", "digest", "levels", "records"],
                )

        # At most 81 neighbours meet in a group.
        groups = step.groupBy("tree", F.floor(F.col("rank") / BUNDLE).alias("bundle")).agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes"), F.first("size").alias("size"))
        return groups.mapInArrow(build, "tree string, bundle long, digest string, levels int, records array<struct<digest:string,children:array<string>>>")

    def proofs(self, requests: DataFrame) -> DataFrame:
        """For each request (tree, rank, ``about``) the leaf found there and its ``path`` to the tree's root, lowest level first.

        Requests for leaves below one node travel together, so the root is
        looked up once however many leaves are asked for.
        """
        about = requests.schema["about"].dataType
        wanted = [requests.select("tree", "rank", "about")]
        for _ in range(1, self.heights):
            wanted.append(wanted[-1].select("tree", F.floor(F.col("rank") / BUNDLE).alias("rank")).distinct().withColumn("about", F.lit(None).cast(about)))
        none = F.array().cast("array<struct<before:string,after:string>>")
        start = self.roots.select("tree", F.lit(0).cast("long").alias("rank"), "digest", none.alias("path"), "height")
        at = start.where(F.col("height") == self.heights)
        for height in reversed(range(self.heights)):
            found = self._descended(at, height, wanted[height])
            at = found.select("tree", "rank", "digest", "path").withColumn("height", F.lit(height)).union(start.where(F.col("height") == height)) if height else found
        lone = start.where("height = 0").join(requests.select("tree", "about"), "tree").select("tree", "rank", "digest", "path", "about")
        return at.union(lone) if self.heights else lone

    def _descended(self, at: DataFrame, height: int, wanted: DataFrame) -> DataFrame:
        """From nodes ``at`` the top of bundles to the ``wanted`` ones below them."""
        records = self._bundles(height).select("digest", "levels", "records").dropDuplicates(["digest"])
        groups = wanted.groupBy("tree", F.floor(F.col("rank") / BUNDLE).alias("bundle")).agg(F.collect_list(F.struct("rank", "about")).alias("wanted"))
        asked = at.withColumnRenamed("rank", "bundle").join(groups, ["tree", "bundle"]).join(records, "digest")

        def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places, nodes, paths = [], [], []
                for row, cell in enumerate(batch.select(["digest", "levels", "records", "ranks", "path"]).to_pylist()):
                    records = {r["digest"]: r["children"] for r in cell["records"]}
                    for rank in cell["ranks"]:
                        node, path = descend(cell["digest"], cell["levels"], records, rank % BUNDLE)
                        places.append(row)
                        nodes.append(node)
                        paths.append(path + cell["path"])
                about = batch["about"].flatten()
                yield pa.RecordBatch.from_arrays(
                    [batch["tree"].take(pa.array(places, pa.int64())), batch["ranks"].flatten(), pa.array(nodes, pa.string()), pa.array(paths, pa.list_(_STEP)), about], ["tree", "rank", "digest", "path", "about"]
                )

        rows = asked.select("tree", "digest", "levels", "records", "path", F.col("wanted.rank").alias("ranks"), F.col("wanted.about").alias("about"))
        return rows.mapInArrow(follow, f"tree string, rank long, digest string, path array<struct<before:string,after:string>>, about {wanted.schema['about'].dataType.simpleString()}")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def prove(docs: DataFrame, path: str, claimed: Column | None = None) -> DataFrame:
    """Store a manifest of ``docs`` under ``path`` and return each row's leaf, proof and whether its ``claimed`` text belongs.

    Leaves cover doc_id, source, lang, n_chars and text, and stand in order of
    ``doc_id`` (null first; rows with equal ids by digest) in the tree of their
    source.  ``claimed`` is the text to be checked, the stored one by default.
    An empty table has no root and gives no rows.
    """
    digest = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    text = F.col("text")
    tree = F.coalesce(F.concat(F.lit("source "), "source"), F.lit("")).alias("tree")
    leaves = docs.select(tree, "doc_id", digest(text).alias("digest"), digest(text if claimed is None else claimed).alias("claimed"))
    leaves = stored(ordinal(leaves, ["doc_id", "digest", "claimed"], within=["tree"], name="rank").withColumn("rank", F.col("rank") - 1))
    trees = Manifest(leaves.select("tree", "rank", "digest"), f"{path}/sources")

    tops = ordinal(trees.roots.select("tree", "digest"), ["tree"], name="rank")
    tops = stored(tops.select(F.lit("all").alias("tree"), (F.col("rank") - 1).alias("rank"), "digest", F.struct("tree", "digest").alias("about")))
    last = Manifest(tops.select("tree", "rank", "digest"), f"{path}/root")
    above = last.proofs(tops.select("tree", "rank", "about")).select("about.tree", F.col("about.digest").alias("subroot"), F.col("path").alias("above"))
    root = last.roots.first()
    above = stored(above.withColumn("root", F.lit(root and root["digest"])))

    found = trees.proofs(leaves.select("tree", "rank", F.struct("doc_id", "claimed").alias("about")))
    rows = found.join(above, "tree").select(
        "about.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "above").alias("path"), "about.claimed"
    )
    others = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    checked = rows.withColumn("proof_sha256", F.sha2(others, 256)).withColumn("folded_root", folded(F.col("claimed"), F.col("path")))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
