"""A quality classifier trained without labelling every document.

Simple labellers look at a document and say clean, junk, toxic or nothing. They overlap and
err. Expectation-maximisation over the counts of all vote patterns estimates how each labeller
votes on each kind of document, which gives every pattern a probability of each kind. The
documents whose kind is thereby certain train a linear scorer over hashed words, which then
judges all documents, those on which the labellers were silent or wrong included."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldcast.llm.batches import map_batches, read_table, utf8
from fieldcast.session import write_table

KINDS = ("clean", "junk", "toxic")
SILENT = len(KINDS)

#: Words that insult.
INSULTS = frozenset(b"clown disgusting idiot loser moron pathetic scum stupid trash worthless".split())

#: How often a reviewer's verdict is right.
REVIEWER = 0.995

#: Documents of each kind that the scorer is trained on at most, and how certain their kind must be.
TRAINING_DOCUMENTS, CERTAIN = (20_000, 10_000, 10_000), (0.97, 0.9, 0.9)

#: Weights of the scorer for each kind but the first, and the G-test value and the logarithm of
#: how much more often it occurs below which a feature has none.
WEIGHTS, LEAST_EVIDENCE, LEAST_ODDS = 1 << 20, 18.0, 4.0

#: A document of which nothing speaks for junk, or for toxic, has odds of exp(-BIAS) of being it.
#: One unusual word should not make a text toxic.
BIAS = (2.2, 6.5)

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NO_SYMBOLS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace())


def shape(text: bytes) -> tuple[float, float, float]:
    """Shares of symbols among the bytes, of capitals among them, and of words that repeat the
    word before them."""
    words = text.lower().split()
    again = sum(map(bytes.__eq__, words[1:], words))
    n = max(1, len(text))
    return (len(text.translate(None, _NO_SYMBOLS)) / n, (n - len(text.translate(None, _CAPITALS))) / n if text else 0.0,
            again / max(1, len(words) - 1))


def votes(text: bytes) -> str:
    """One digit for each labeller: the number of a kind, or SILENT."""
    symbols, capitals, again = shape(text)

    def judge(share: float, clean: float, junk: float) -> int:
        return 0 if share <= clean else 1 if share >= junk else SILENT

    insults = 2 if not INSULTS.isdisjoint(WORD.findall(text.lower())) else SILENT
    return f"{judge(symbols, 0.06, 0.09)}{judge(capitals, 0.1, 0.4)}{judge(again, 0.1, 0.3)}{insults}"


def label_model(patterns: dict[str, int], reviewed: bool = False, rounds: int = 100) -> dict[str, np.ndarray]:
    """Probabilities of the kinds for every vote pattern, by expectation-maximisation.

    Begins with the majority of the votes and assumes that labellers err independently. With
    ``reviewed``, the last labeller is a reviewer, right in REVIEWER of the cases; how the
    others vote is estimated."""
    if not patterns:
        return {}
    keys = sorted(patterns)
    counts = np.array([patterns[k] for k in keys], float)
    given = np.array([[int(v) for v in k] for k in keys])
    onehot = np.eye(SILENT + 1)[given]  # pattern, labeller, vote
    tally = onehot[:, :, :SILENT].sum(axis=1)
    if reviewed:
        tally += 4 * onehot[:, -1, :SILENT]
    # A single objection outweighs approval: labellers approve of what they can't judge.
    belief = tally * np.array([0.5, 3, 3]) + np.array([0.5, 0.05, 0.05])
    belief /= belief.sum(axis=1, keepdims=True)
    review = np.full((SILENT, SILENT), (1 - REVIEWER) / (SILENT - 1)) + np.eye(SILENT) * (REVIEWER - (1 - REVIEWER) / (SILENT - 1))
    for _ in range(rounds):
        weight = belief * counts[:, None]
        prior = (weight.sum(axis=0) + 1) / (counts.sum() + len(KINDS))
        table = np.einsum("pk,plv->klv", weight, onehot) + 0.01
        table /= table.sum(axis=2, keepdims=True)
        if reviewed:
            table[:, -1, :SILENT] = review
            table[:, -1, SILENT] = 1
        logs = np.log(prior) + np.einsum("plv,klv->pk", onehot, np.log(table))
        new = np.exp(logs - logs.max(axis=1, keepdims=True))
        new /= new.sum(axis=1, keepdims=True)
        if np.abs(new - belief).max() < 1e-6:
            break
        belief = new
    return dict(zip(keys, belief))


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its beginnings, which inflected forms share."""
    return [zlib.crc32(word) % WEIGHTS, *(zlib.crc32(word[:n] + b"*") % WEIGHTS for n in range(4, min(8, len(word))))]


def document_words(text: bytes) -> set[bytes]:
    """Distinct words, and the document's shape in words of its own."""
    found = set(WORD.findall(text.lower()))
    found.update(b"%c %d" % (65 + i, min(9, int(20 * share))) for i, share in enumerate(shape(text)))
    return found


def feature_weights(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Weights of every feature for junk and for toxic against clean.

    ``counts[k]`` says in how many training documents of kind k each feature occurs, of
    ``documents[k]`` in all. A weight is the logarithm of how much more often the feature
    occurs in that kind. Features whose counts could be chance (G-test) weigh nothing, and so do
    those that are only somewhat more frequent, such as all words of a language in which more
    is junk: the many words of a long text would outvote the few that matter."""
    weights = np.zeros((SILENT - 1, counts.shape[1]))
    clean, n = counts[0], np.maximum(documents, 1)
    for kind in range(1, SILENT):
        own, both = counts[kind], clean + counts[kind]
        share = n[kind] / (n[0] + n[kind])
        with np.errstate(divide="ignore", invalid="ignore"):
            test = 2 * (np.nan_to_num(own * np.log(own / (both * share)))
                        + np.nan_to_num(clean * np.log(clean / (both * (1 - share)))))
        odds = np.log((own + 0.2) / n[kind]) - np.log((clean + 0.2) / n[0])
        weights[kind - 1] = np.where((test >= LEAST_EVIDENCE) & (odds >= LEAST_ODDS), odds, 0)
    return weights


class WordScores(dict):
    """A kind's score by word, that of the feature that says most; computed when first asked for."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = score = float(self.weights[word_features(word)].max())
        return score


def fit(docs: DataFrame, reviewed: DataFrame | None = None) -> np.ndarray:
    """The scorer's weights, from the votes on all documents.

    ``reviewed`` (doc_id, quality, toxic) is one more labeller, silent where it has no row. Of
    documents of certain kind, at most TRAINING_DOCUMENTS train the scorer."""
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8("text"))
    voted = map_batches(texts, lambda: lambda b: {"doc_id": b.column("doc_id"), "votes": [
        votes(t) for t in b.column("text").to_pylist()]}, "doc_id bigint, votes string")
    if reviewed is not None:
        verdict = F.when(F.max("toxic") == 1, "2").when(F.min("quality") == 0, "1").when(
            (F.max("toxic") == 0) & (F.min("quality") == 1), "0").otherwise(str(SILENT))
        known = reviewed.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(verdict.alias("verdict"))
        voted = voted.join(known, "doc_id", "left").select(
            "doc_id", F.concat("votes", F.coalesce("verdict", F.lit(str(SILENT)))).alias("votes"))
    voted = write_table(voted, "votes")
    beliefs = label_model({r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}, reviewed is not None)
    samples = []
    for kind, most in enumerate(TRAINING_DOCUMENTS):
        least = min(CERTAIN[kind], max((b[kind] for b in beliefs.values()), default=1))
        certain = [k for k, b in beliefs.items() if b[kind] >= least and b.argmax() == kind]
        samples.append(voted.where(F.col("votes").isin(certain)).orderBy(F.xxhash64("doc_id")).limit(most))
    sample = reduce(DataFrame.union, samples)
    kinds = {k: int(b.argmax()) for k, b in beliefs.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros((SILENT, WEIGHTS), np.int64), np.zeros(SILENT, np.int64)
        for batch in batches:
            for pattern, text in zip(batch.column("votes").to_pylist(), batch.column("text").to_pylist()):
                counts[kinds[pattern], list({f for w in document_words(text) for f in word_features(w)})] += 1
                documents[kinds[pattern]] += 1
        for kind in np.flatnonzero(documents):
            found = np.append(np.flatnonzero(counts[kind]), -1)  # -1: all documents
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), kind)), pa.array(found),
                                              pa.array(np.append(counts[kind][found[:-1]], documents[kind]))],
                                             names=["kind", "feature", "n"])

    training = texts.join(F.broadcast(sample), "doc_id")  # as many rows as TRAINING_DOCUMENTS says
    found = (training.mapInArrow(count, "kind bigint, feature bigint, n bigint").groupBy("kind", "feature")
             .agg(F.sum("n").alias("n")).toArrow())
    kind, place, n = (found.column(c).to_numpy() for c in ("kind", "feature", "n"))
    counts = np.zeros((SILENT, WEIGHTS + 1))
    counts[kind, place] = n
    return feature_weights(counts[:, :-1], counts[:, -1])


def kind_scores(docs: DataFrame, weights: np.ndarray):
    """A column function of the text: probabilities that it is junk and that it is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    result = StructType([StructField(k, DoubleType()) for k in KINDS[1:]])
    known: list[WordScores] = []

    @F.arrow_udf(result)
    def score(texts: pa.Array) -> pa.Array:
        if not known:
            known.extend(map(WordScores, shared.value))
        out = []
        for text in texts.to_pylist():
            words = document_words(text or b"")
            out.append([1 / (1 + math.exp(bias - min(30.0, sum(map(k.__getitem__, words))))) for bias, k in zip(BIAS, known)])
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in zip(*out)] or [pa.array([], pa.float64())] * 2,
                                          names=list(KINDS[1:]))

    return score


def accepted(docs: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """The documents that are more likely clean than junk or toxic, with all their columns.
    Null and empty texts have nothing against them and stay."""
    score = kind_scores(docs, fit(docs, reviewed))(utf8("text"))
    return docs.where(F.greatest(score["junk"], score["toxic"]) < 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probabilities of being junk and of being toxic, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    score = kind_scores(docs, fit(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", score(utf8("text")).alias("score")).select("doc_id", "score.*")
    return scored.withColumn("kept", F.greatest("junk", "toxic") < 0.5)
