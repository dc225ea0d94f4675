"""A manifest that proves, document by document, that a dataset is still what it was.

Every document is a leaf with a SHA-256 digest. Per source, leaves stand in order of doc_id, and
every ``FAN_OUT`` neighbours become one node whose digest is that of theirs, level by level up to
the source's subroot; the subroots become the root in the same way. Nodes are stored by content:
a digest and its children's digests.

Proofs are read from the root down. Requests for leaves that share a path travel down it as one
row, choose children by the digits of their place, and collect the digests of those not chosen.
The segments of a path, reversed, are a leaf's proof: with them anyone can compute the root from
the document alone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.operators.positions import global_positions
from fieldcast.session import write_table

#: Children of a node.
FAN_OUT = 16

#: What a leaf's digest covers, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _field(name: str) -> F.Column:
    text = F.col(name).cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def _digests(docs: DataFrame, name: str) -> DataFrame:
    """``doc_id``, ``source``, each row's digest, and ``copy``, which tells rows that repeat both
    apart: their place in order of digest."""
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                       F.sha2(F.concat(*map(_field, FIELDS)), 256).alias(name))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("source", "doc_id").orderBy(name)))


@dataclass
class Manifest:
    """``root``; ``leaves`` (source, doc_id, copy, leaf, tree, place); ``trees`` (tree, height,
    subroot), one for each source; and the stored nodes (digest, children) by height above the
    leaves of the sources' trees, and by height above the subroots."""

    root: str | None
    leaves: DataFrame
    trees: DataFrame
    nodes: list[DataFrame]
    top_nodes: list[DataFrame]


def _stored_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes above (tree, place, n, digest), where n is how many a tree has, level by level;
    and (tree, height, digest) of each tree's last one."""
    levels, tops = [], []
    while True:
        tops.append(nodes.where("n = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            return levels, reduce(DataFrame.union, tops)
        runs = nodes.groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("place"), F.expr(f"(n - 1) div {FAN_OUT} + 1").alias("n")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).getField("digest").alias("children"))
        nodes = write_table(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-nodes")
        levels.append(nodes.select("digest", "children"))
        nodes = nodes.drop("children")


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of all documents; without any, its root is None.

    A null field differs from an empty one, and null sources and doc_ids come first. Rows that
    repeat a doc_id are leaves next to each other. Columns other than ``FIELDS`` are not covered."""
    leaves, _ = global_positions(_digests(docs, "leaf"), ["source", "doc_id", "copy"])
    sources = leaves.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    sources, n_trees = global_positions(sources, "source", "tree")
    sources = sources.withColumnRenamed("source", "of")
    leaves = write_table(leaves.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc_id", "copy", "leaf", "tree", (F.col("position") - F.col("first")).alias("place"), "n"), "manifest-leaves")
    nodes, trees = _stored_levels(leaves.select("tree", "place", "n", F.col("leaf").alias("digest")))
    trees = write_table(trees.withColumnRenamed("digest", "subroot"), "manifest-trees")
    top_nodes, top = _stored_levels(trees.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).alias("n"),
                                                 F.col("subroot").alias("digest")))
    root = top.first()
    return Manifest(root["digest"] if root else None, leaves.drop("n"), trees, nodes, top_nodes)


def _segment(digit: F.Column) -> F.Column:
    """The digests left and right of the chosen child."""
    return F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                    F.array_join(F.slice("children", digit + 2, F.lit(FAN_OUT)), "").alias("right"))


def _stored(nodes: DataFrame) -> DataFrame:
    """Nodes to look up by digest. They and the paths to them grow with the documents, and paths are
    many times larger than Spark expects, so these joins sort and merge; none is sent to every task."""
    return nodes.dropDuplicates(["digest"]).hint("merge")


def _descend(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Requests (tree, place, digest, path) one level further down, one row for each child."""
    found = requests.join(_stored(nodes), "digest")
    chosen = found.select("tree", "place", "path", "children", F.posexplode("children").alias("digit", "digest"))
    return chosen.select("tree", (F.col("place") * FAN_OUT + F.col("digit")).alias("place"), "digest",
                         F.concat("path", F.array(_segment(F.col("digit")))).alias("path"))


def _requested_runs(spark, manifest: Manifest) -> DataFrame:
    """``tree``, ``run``, the digests of its leaves as ``children``, null where a leaf is a whole
    tree, and ``path``, the segments from the root down to the run."""
    start = spark.range(1).select(F.lit(0).alias("tree"), F.lit(0).cast("bigint").alias("place"), F.lit(manifest.root).alias("digest"),
                                  F.expr("cast(array() as array<struct<left string, right string>>)").alias("path"))
    for nodes in reversed(manifest.top_nodes):
        start = _descend(start, nodes)
    subroots = write_table(start.select(F.col("place").alias("tree"), "digest", "path").join(manifest.trees.drop("subroot"), "tree")
                           .withColumn("place", F.lit(0).cast("bigint")), "manifest-subroots")

    def entering(height: int) -> DataFrame:
        return subroots.where(F.col("height") == height).select("tree", "place", "digest", "path")

    single = entering(0).select("tree", F.col("place").alias("run"), F.expr("cast(null as array<string>)").alias("children"), "path")
    if not manifest.nodes:
        return single
    requests = entering(len(manifest.nodes))
    for height in range(len(manifest.nodes) - 1, 0, -1):
        requests = _descend(requests, manifest.nodes[height]).union(entering(height))
    runs = requests.join(_stored(manifest.nodes[0]), "digest")
    return runs.select("tree", F.col("place").alias("run"), "children", "path").union(single)


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Every document of the manifest that ``docs`` still has, checked through its proof.

    ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the digest of the proof, are the
    manifest's; ``folded_root`` follows from the document as it is now and the proof, and the
    document is ``verified`` if that is the root. Documents are matched by source and doc_id, and
    rows that repeat both in order of their digests. Added and missing documents give no row."""
    if manifest.root is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, "
                                                     "folded_root string, verified boolean")
    now = _digests(docs, "now").select(*(F.col(c).alias(f"now_{c}") for c in ("source", "doc_id", "copy")), "now")
    same = reduce(F.Column.__and__, (F.col(c).eqNullSafe(F.col(f"now_{c}")) for c in ("source", "doc_id", "copy")))
    leaves = manifest.leaves.join(now.hint("merge"), same).withColumn("run", F.expr(f"place div {FAN_OUT}"))
    own = F.array(_segment((F.col("place") % FAN_OUT).cast("int")))
    proof = F.concat(F.when(F.col("children").isNull(), F.slice("path", 1, 0)).otherwise(own), F.reverse("path"))
    digest = F.sha2(F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), ""), 256)
    folded = F.aggregate("proof", F.col("now"), lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))
    return (leaves.join(_requested_runs(docs.sparkSession, manifest).hint("merge"), ["tree", "run"]).join(manifest.trees.select("tree", "subroot"), "tree")
            .select("doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), proof.alias("proof"), "now")
            .select("doc_id", "leaf", "subroot", "root", digest.alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
