"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its shingles. Equal sets are put into one class first, and only one
document of a class goes on. In each of several independent trees, a document chooses the
shingles that a random hash ranks first and goes down one branch for each: similar documents
choose alike and meet. Nodes with few documents compare all of them. In nodes with many, every
document is compared with the node's leader, the one most like all others, and all choose again
and branch further.

Comparisons look at a short signature first, which rules out nearly all unrelated pairs. What
is left is confirmed on the full sets, in an order that spares pairs whose documents are
already known to be connected."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm.batches import map_batches, read_table, utf8
from fieldcast.llm.components import connected_components
from fieldcast.llm.words import hash_words, mixed
from fieldcast.session import write_table

SHINGLE_WORDS = 5

#: Percent of the union that two documents share at least.
SIMILARITY = 75

#: Independent trees, their depth, and the branches a document takes at each node. Documents
#: at the least similarity choose a branch in common with probability 0.95, so that five trees
#: or more miss one pair in a million.
TREES, DEPTH, BRANCHES = 6, 3, 2

#: Documents that a node compares exhaustively.
SMALL_NODE = 40

#: Differing bits, of 128, up to which signatures are taken for similar. Documents at the least
#: similarity differ in 22 on average, with a standard deviation of 4.3; unrelated ones in 64.
#: Sets of fewer shingles than ``SIGNED`` are too small for their bits to be that regular, and
#: are always compared in full.
SIGNATURE_BITS, SIGNED = 44, 24

#: Rounds that confirm each document's closest pair alone, before all that is left.
CLOSEST_ROUNDS = 2

#: Slots in which shingles are counted to tell the rare ones.
RARITY = 1 << 20

_rng = np.random.default_rng(75)
_MULTIPLIERS = _rng.integers(1, 2**62, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sign_a bigint, sign_b bigint, "
          "chosen array<int>")


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS):
    """The sorted distinct shingle hashes of each text; with fewer words, of the whole text."""
    for _, words in hash_words(texts):
        bounds = np.searchsorted(words.text, np.arange(len(words.texts)))
        rolled, n = words.hash.copy(), len(words.hash)
        for k in range(1, size):
            rolled[:n - k] = mixed(rolled[:n - k] * np.uint64(3) + words.hash[k:])
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if 0 < stop - start < size:
                short = words.hash[start]
                for k in range(start + 1, stop):
                    short = mixed(np.array([short * np.uint64(7) + words.hash[k]], np.uint64))[0]
                yield np.array([short], np.uint64)
            else:
                yield np.unique(rolled[start:max(start, stop - size + 1)])


def _signature(shingles: np.ndarray) -> np.uint64:
    """64 bits, each what the majority of the shingles have there."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)).view(np.uint64)[0]


def sketches(docs: DataFrame) -> DataFrame:
    """What the join needs to know of each document: size and fingerprint of its set, its
    signature, and the shingles it chooses at each depth of each tree."""

    def make():
        def sketch(batch: pa.RecordBatch) -> dict:
            rows = []
            with np.errstate(over="ignore"):
                for own in shingle_sets(batch.column("text")):
                    if not len(own):
                        rows.append((0, 0, 0, 0, 0, []))
                        continue
                    other = mixed(own + np.uint64(11))
                    ranks = own * _MULTIPLIERS[:, None]
                    ranks ^= ranks >> np.uint64(32)
                    ranks *= np.uint64(0xD6E8FEB86659FD93)
                    if len(own) > BRANCHES:
                        ranks = np.partition(ranks, BRANCHES - 1, axis=1)
                    chosen = np.resize(ranks[:, :BRANCHES], (len(ranks), BRANCHES)) if len(own) >= BRANCHES else \
                        np.repeat(ranks, BRANCHES, axis=1)
                    ints = np.array([own.sum(), other.sum(), _signature(own), _signature(other)], np.uint64)
                    rows.append((len(own), *ints.view(np.int64).tolist(), chosen.ravel().astype(np.uint32).view(np.int32)))
            n, set_a, set_b, sign_a, sign_b, chosen = zip(*rows)
            return {"doc_id": batch.column("doc_id"), "n_shingles": n, "set_a": set_a, "set_b": set_b,
                    "sign_a": sign_a, "sign_b": sign_b, "chosen": chosen}

        return sketch

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), utf8("text")), make, SKETCH)


def _distance(x: str, y: str) -> F.Column:
    """Differing bits of two signatures."""
    return F.expr(f"bit_count({x}.sign_a ^ {y}.sign_a) + bit_count({x}.sign_b ^ {y}.sign_b)")


def _alike(x: str, y: str, similarity: int) -> F.Column:
    """Whether two sets can be similar, by their sizes and signatures."""
    small, large = f"least({x}.n_shingles, {y}.n_shingles)", f"greatest({x}.n_shingles, {y}.n_shingles)"
    return F.expr(f"100L * {small} >= {similarity}L * {large}") & ((_distance(x, y) <= SIGNATURE_BITS) | F.expr(f"{small} < {SIGNED}"))


def _leaders(rows: DataFrame) -> DataFrame:
    """One document of each node that is like many others there: the first of those that share
    the node's most frequent slice of a signature."""
    own = F.struct("doc_id", "n_shingles", "sign_a", "sign_b")
    slices = rows.groupBy("node", F.expr("sign_a & 65535").alias("slice")).agg(F.count("*").alias("n"), F.min(own).alias("leader"))
    return slices.groupBy("node").agg(F.max_by("leader", F.struct("n", -F.col("slice"))).alias("leader"))


def _branches(rows: DataFrame, depth: int) -> DataFrame:
    """Every row once for each branch that its document takes at this depth."""
    branches = F.explode(F.array_distinct(F.slice("chosen", depth * BRANCHES + 1, BRANCHES)))
    return rows.withColumn("branch", branches).withColumn("node", F.xxhash64("node", "branch")).drop("branch")


def candidate_pairs(classes: DataFrame, similarity: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` that meet in a node and may be similar, and the rows (node, doc_id,
    n_shingles, sign_a, sign_b) of nodes that stayed large to the end.

    Large nodes are few, as each holds many documents. Their leaders go to the documents wherever
    these lie, so no task has to take in a whole node."""
    trees = F.array(*[F.struct(F.xxhash64(F.lit(t)).alias("node"), F.slice("chosen", t * DEPTH * BRANCHES + 1, DEPTH * BRANCHES).alias("chosen"))
                      for t in range(TREES)])
    rows = classes.select("doc_id", "n_shingles", "sign_a", "sign_b", F.inline(trees))
    found = []
    for depth in range(DEPTH):
        rows = write_table(_branches(rows, depth), "nodes")
        sizes = write_table(rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node-sizes")
        large = write_table(sizes.where(F.col("n") > SMALL_NODE).select("node"), "large-nodes")
        shared = write_table(sizes.where(F.col("n") <= SMALL_NODE).select("node"), "small-nodes")
        small = rows.join(shared, "node", "left_semi").select("node", "doc_id", "n_shingles", "sign_a", "sign_b")
        met = small.alias("x").join(small.alias("y"), F.expr("x.node = y.node and x.doc_id < y.doc_id") & _alike("x", "y", similarity))
        met = met.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), _distance("x", "y").alias("distance"))
        found.append(write_table(met.distinct(), "met"))
        rows = rows.join(large, "node")
        led = rows.alias("x").join(write_table(_leaders(rows), "leaders"), "node").where(
            F.expr("x.doc_id != leader.doc_id") & _alike("x", "leader", similarity))
        led = led.select(F.least("x.doc_id", "leader.doc_id").alias("a"), F.greatest("x.doc_id", "leader.doc_id").alias("b"),
                         _distance("x", "leader").alias("distance"))
        found.append(write_table(led.distinct(), "met"))
    return write_table(reduce(DataFrame.union, found).distinct(), "pairs"), rows


def _closest(pairs: DataFrame) -> DataFrame:
    """Each document's pair with the partner whose signature is closest to its own."""
    sides = [pairs.select(F.col(x).alias("one"), F.struct("distance", F.col(y).alias("other")).alias("pair"))
             for x, y in (("a", "b"), ("b", "a"))]
    best = sides[0].union(sides[1]).groupBy("one").agg(F.min("pair").alias("pair"))
    return best.select(F.least("one", "pair.other").alias("a"), F.greatest("one", "pair.other").alias("b")).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def sets():
        return lambda batch: {"doc_id": batch.column("doc_id"),
                              "shingles": [s.tobytes() for s in shingle_sets(batch.column("text"))]}

    texts = docs.select(F.col("doc_id").cast("bigint"), utf8("text")).join(named, "doc_id", "left_semi")
    own = write_table(map_batches(texts, sets, "doc_id bigint, shingles binary"), "sets").dropDuplicates(["doc_id"])

    def compare():
        def compared(batch: pa.RecordBatch) -> dict:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * shared >= similarity * (len(x) + len(y) - shared))
            kept = batch.filter(pa.array(keep))
            return {"a": kept.column("a"), "b": kept.column("b")}

        return compared

    both = (pairs.join(own.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(own.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    return write_table(map_batches(both, compare, "a bigint, b bigint"), "confirmed")


def _between(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs whose documents are not known to be connected."""
    known = lambda c: components.select(F.col("id").alias(c), F.col("component").alias(f"{c}_in"))
    joined = pairs.join(known("a"), "a", "left").join(known("b"), "b", "left")
    return joined.where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select(*pairs.columns)


def _unresolved(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``doc_id``, ``component`` and ``main`` of the documents in large nodes that hold several
    components; ``main`` says that it is the largest one in every such node of the document."""
    rows = rows.select("node", "doc_id", "n_shingles", "sign_a", "sign_b").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    sizes = rows.groupBy("node", "component").count()
    largest = sizes.groupBy("node").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("parts"))
    mixed_nodes = rows.join(largest.where("parts > 1"), "node")
    return write_table(mixed_nodes.groupBy("doc_id", "n_shingles", "sign_a", "sign_b").agg(
        F.min("component").alias("component"), F.min(F.col("component") == F.col("most.component")).alias("main")), "unresolved")


def _rare_pairs(unresolved: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Pairs of the unresolved documents that can be similar though not yet connected.

    Similar sets share one of their rarest shingles: of n, they may differ in so few that the
    rarest ones can't all be missing in the other. In copies with many edits these are the
    edited places, which hardly any other document has. Rarity is counted in a table of fixed
    size; any order of the shingles would give the same links."""
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8("text")).join(unresolved, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY, np.int64)
        for batch in batches:
            for own in shingle_sets(batch.column("text")):
                np.add.at(total, (own % np.uint64(RARITY)).astype(np.int64), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["slot", "n"])

    slots = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(RARITY, np.int64)
    rarity[slots.column("slot").to_numpy()] = slots.column("n").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def rarest():
        table = shared.value

        def choose(batch: pa.RecordBatch) -> dict:
            shingles, of, places = [], [], []
            for i, own in enumerate(shingle_sets(batch.column("text"))):
                order = np.lexsort((own, table[(own % np.uint64(RARITY)).astype(np.int64)]))
                # A similar set shares at least this percentage of the shingles.
                most = len(own) - -(-similarity * len(own) // 100) + 1
                places.append(np.arange(most))
                own = own[order[:most]]
                shingles.append(own.view(np.int64))
                of.append(np.full(len(own), i))
            of = np.concatenate(of)
            rows = batch.drop_columns(["text"]).take(pa.array(of))
            return {"shingle": np.concatenate(shingles), "place": np.concatenate(places), **{n: rows.column(n) for n in rows.schema.names}}

        return choose

    rows = write_table(map_batches(texts, rarest, "shingle bigint, place bigint, doc_id bigint, n_shingles bigint, "
                                   "sign_a bigint, sign_b bigint, component bigint, main boolean"), "rarest")
    # Sets share nothing before their first common shingle, which leaves too little if it comes late.
    enough = f"{100 + similarity} * least(x.n_shingles - x.place, y.n_shingles - y.place) >= {similarity} * (x.n_shingles + y.n_shingles)"
    met = rows.where("not main").alias("x").join(rows.alias("y"), F.expr("x.shingle = y.shingle and x.component != y.component")
                                           & F.expr(enough) & _alike("x", "y", similarity))
    return met.select(F.expr("least(x.doc_id, y.doc_id)").alias("a"), F.expr("greatest(x.doc_id, y.doc_id)").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    Two documents are linked if their sets of five-word shingles share at least ``similarity``
    percent of their union. A text of fewer words is one shingle; null and empty texts have
    none and are linked with nothing. Only doc_id and text are read. Every row gives a row;
    rows that repeat a doc_id must repeat its text too."""
    sketch = write_table(sketches(docs), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    filled = sketch.where("n_shingles > 0")
    classes = write_table(filled.groupBy(*key).agg(F.min("doc_id").alias("first")), "classes")
    firsts = filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    pairs, large = candidate_pairs(firsts, similarity)
    # Links to the closest partners connect most of what is connected at all.
    links = components = None
    for _ in range(CLOSEST_ROUNDS):
        some = write_table(_closest(pairs), "closest")
        found = confirmed(some, docs, similarity)
        links = found if links is None else links.union(found)
        components = connected_components(links)
        pairs = write_table(_between(pairs.join(some, ["a", "b"], "left_anti"), components), "pairs")
    rest = write_table(pairs.select("a", "b").union(_rare_pairs(_unresolved(large, components), docs, similarity)).distinct(), "pairs")
    if not rest.isEmpty():
        components = connected_components(links.union(confirmed(rest, docs, similarity)))
    members = classes.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        *key, F.coalesce("component", "first").alias("component_id"))
    return sketch.join(members, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates, with all columns."""
    dropped = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
