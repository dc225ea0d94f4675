"""Scores of documents under a language model learned from the corpus itself.

The model reads each text from beginning to end and predicts its tokens bit by bit from those
before them, with an online logistic mixer. While it reads a document it adapts to it: a token
that has stood there before is likelier to come again. Every tenth document or so is held out:
the model learns nothing from it.

Few tokens make up most of any text: those above a fixed share of the corpus, whose number is
thereby bounded, have bits of their own. For the rest, the mixer predicts that a rare token
comes. Which one it is follows from counts and spelling, scored once for each and joined."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm.batches import map_batches, read_table, utf8
from fieldcast.llm.mixing import Mixer, TextMixer, TokenTree
from fieldcast.session import write_table

#: Documents are held out if the CRC-32 of their id leaves no rest when divided by this.
FOLDS = 10

#: A token is common if it stands twice or more and makes up at least one part in so many, so
#: there are no more than that.
COMMON = 500_000

#: Distinct tokens that a task counts before it hands them on.
TASK_TOKENS = 1_000_000

#: Numbers in a row of learned parts.
PART = 1 << 16

#: What is taken off each known rare token's count for new tokens, and how much of that goes to
#: spelling; the rest is spread evenly over as many new tokens as there are known ones.
DISCOUNT, SPELLED = 0.7, 0.3

#: Tokens of a document after which it counts as much as the corpus does.
CORPUS_WEIGHT = 10_000.0

#: Tokens that are read together; a longer text is read alone.
READ_TOKENS = 200_000

#: The token behind a document's last word.
END = b""


def read_tokens(texts: list[bytes], numbers: dict[bytes, int]) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
    """Runs of whole texts: the first text's place, the tokens, their numbers, and how many
    each text has. Tokens without a number get the one behind the last."""
    tokens, lengths, first = [], [], 0
    for i, text in enumerate(texts):
        own = text.lower().split()
        tokens += own
        tokens.append(END)
        lengths.append(len(own) + 1)
        if len(tokens) >= READ_TOKENS or i == len(texts) - 1:
            yield first, tokens, np.fromiter(map(numbers.get, tokens, repeat(len(numbers))), np.int64, len(tokens)), np.array(lengths)
            tokens, lengths, first = [], [], i + 1


def places(lengths: np.ndarray) -> np.ndarray:
    """Each token's place in its text."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def earlier(text: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """How often each token has stood in its text before."""
    pairs = text * (tokens.max(initial=0) + 1) + tokens
    order = np.argsort(pairs, kind="stable")
    begins = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    times = np.empty(len(order), np.int64)
    times[order] = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
    return times


def held_out(doc_id: str = "doc_id") -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` and ``n``, how often it stands in documents that aren't held out; 0 for tokens
    of held-out documents alone."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          names=["token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
                tokens = text.lower().split()
                if out:
                    counts.update(dict.fromkeys([*tokens, END], 0))
                else:
                    counts.update(tokens)
                    counts[END] += 1
                if len(counts) > TASK_TOKENS:
                    yield rows(counts)
                    counts = Counter()
        if counts:
            yield rows(counts)

    return docs.mapInArrow(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def learned(rows: DataFrame, kind: type[Mixer], learn_from: Callable[[Mixer, pa.RecordBatch], None]) -> Mixer:
    """A mixer that has learned from all rows. Tasks learn apart; what they learned is added up
    part by part, and only the sum, of fixed size, comes to the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, any_rows = kind(), False
        for batch in batches:
            if batch.num_rows:
                learn_from(mixer, batch)
                any_rows = True
        if any_rows:
            parts = mixer.parts()
            chunks = [zlib.compress(parts[at:at + PART].tobytes(), 1) for at in range(0, len(parts), PART)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int64()), pa.array(chunks, pa.binary())],
                                             names=["part", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, None
        for batch in batches:
            for part, numbers in zip(batch.column("part").to_pylist(), batch.column("numbers").to_pylist()):
                total = total + np.frombuffer(zlib.decompress(numbers), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())],
                                         names=["part", "numbers"])

    schema = "part bigint, numbers binary"
    parts = rows.mapInArrow(learn, schema).groupBy("part").applyInArrow(add, schema).collect()
    if not parts:
        return kind()
    return kind.of(np.concatenate([np.frombuffer(zlib.decompress(r["numbers"]), np.float32) for r in sorted(parts)]))


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document ``held_out``, ``n_tokens`` with the end, ``n_known`` of them seen in
    training, ``train_tokens``, and log10 probabilities: ``base_score`` by smoothed token counts
    and ``score`` by the model, which ``bits_per_byte`` gives for each byte of text.

    Tasks learn apart before what they learned is added up, so scores depend a little on how the
    documents are partitioned.

    A null or empty text is an end alone. Only doc_id and text are read; the scores of rows that
    repeat a doc_id are added up."""
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8("text"), held_out().alias("held_out"))
    vocabulary = write_table(token_counts(texts), "tokens")
    totals = vocabulary.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    train_tokens, distinct = (int(x or 0) for x in totals)
    is_common = (F.col("n") > 1) & (F.col("n") * COMMON >= train_tokens)
    common = sorted((bytes(r["token"]), r["n"]) for r in vocabulary.where(is_common).toLocalIterator())
    rare_tokens, rare_distinct = train_tokens - sum(n for _, n in common), distinct - len(common)

    def base_score(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.1) / (train_tokens + 0.1 * (distinct + 1)))

    share = docs.sparkSession.sparkContext.broadcast
    known = share(({token: i for i, (token, _) in enumerate(common)}, TokenTree([*(n for _, n in common), max(1, rare_tokens)]),
                   np.append(base_score(np.array([n for _, n in common], float)), 0.0)))

    def read(mixer: TextMixer, batch: pa.RecordBatch) -> None:
        numbers, tree, _ = known.value
        for _, _, own, lengths in read_tokens(batch.column("text").to_pylist(), numbers):
            mixer.learn_text(tree, own, places(lengths))

    text_reader = share(learned(texts.where("not held_out").select("text"), TextMixer, read).reader())
    spelling_mixer = share(learned(vocabulary.where("n > 0").select("token"), Mixer,
                                   lambda mixer, batch: mixer.learn(batch.column("token").to_pylist())))

    def score():
        spelling = spelling_mixer.value

        def scores(batch: pa.RecordBatch) -> dict:
            n = batch.column("n").to_numpy().astype(float)
            new = SPELLED * 10 ** spelling.log10(batch.column("token").to_pylist()) + (1 - SPELLED) / (distinct + 1)
            model = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * rare_distinct * new) / rare_tokens if rare_tokens else new
            return {"token": batch.column("token"), "n": batch.column("n"), "base": base_score(n), "model": model}

        return scores

    scored = write_table(map_batches(vocabulary.where(~is_common), score, "token binary, n bigint, base double, model double"),
                         "token-scores")
    fields = {"doc_id": pa.int64(), "token": pa.binary(), "weights": pa.list_(pa.float32()), "times": pa.int64(), "known": pa.int64(),
              "base": pa.float64(), "model": pa.float64(), "n_bytes": pa.int64()}

    def rows(**columns) -> pa.RecordBatch:
        n = len(columns["doc_id"])
        columns |= {c: pa.nulls(n, t) for c, t in fields.items() if c not in columns}
        return pa.RecordBatch.from_arrays([v if isinstance(v := columns[c], pa.Array) else pa.array(v, t) for c, t in fields.items()],
                                          names=list(fields))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, and one for each rare token of a text, as soon as some are read."""
        (numbers, tree, base), reader = known.value, text_reader.value
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for first, tokens, own, lengths in read_tokens(texts, numbers):
                place, text = places(lengths), np.repeat(np.arange(len(lengths)), lengths)
                weight = CORPUS_WEIGHT * reader.probabilities(tree, own, place)
                rare = own == len(numbers)
                logs = np.where(rare, 0, np.log10(weight + earlier(text, own))) - np.log10(CORPUS_WEIGHT + place)
                n_known = np.bincount(text, ~rare).astype(np.int64)
                yield rows(doc_id=ids.slice(first, len(lengths)), times=n_known, known=n_known, base=np.bincount(text, base[own]),
                           model=np.bincount(text, logs), n_bytes=[len(t) for t in texts[first:first + len(lengths)]])
                if rare.any():
                    at = np.flatnonzero(rare)
                    names = pa.array([tokens[i] for i in at.tolist()], pa.binary()).dictionary_encode()
                    pairs = text[at] * len(names.dictionary) + names.indices.to_numpy()
                    order = np.argsort(pairs, kind="stable")
                    begins = np.flatnonzero(np.diff(pairs[order], prepend=-1))
                    of, name = np.divmod(pairs[order[begins]], len(names.dictionary))
                    own_weights = pa.ListArray.from_arrays(np.append(begins, len(at)).astype(np.int32), weight[at[order]].astype(np.float32))
                    yield rows(doc_id=ids.take(pa.array(first + of)), token=names.dictionary.take(pa.array(name)), weights=own_weights,
                               times=np.diff(begins, append=len(at)))

    schema = "doc_id bigint, token binary, weights array<float>, times bigint, known bigint, base double, model double, n_bytes bigint"
    parts = write_table(texts.select("doc_id", "text").mapInArrow(add, schema), "document-tokens")
    # Each occurrence adds one to the weight of the next.
    adapted = F.expr("if(times = 1, log10(weights[0] * model), "
                     "aggregate(transform(weights, (w, k) -> log10(w * model + k)), 0D, (s, x) -> s + x))")
    rare = (parts.where("token is not null").select("doc_id", "token", "weights", "times").join(scored, "token")
            .select("doc_id", "times", F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"),
                    (F.col("times") * F.col("base")).alias("base"), adapted.alias("model"), F.lit(0).cast("bigint").alias("n_bytes")))
    sums = (parts.where("token is null").drop("token", "weights").unionByName(rare).groupBy("doc_id")
            .agg(F.sum("times").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base_score"),
                 F.sum("model").alias("score"), F.sum("n_bytes").alias("n_bytes")))
    bits = -F.col("score") * math.log2(10) / F.when(F.col("n_bytes") > 0, F.col("n_bytes"))
    return sums.select("doc_id", held_out().alias("held_out"), "n_tokens", F.col("n_known").cast("bigint"),
                       F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score", bits.alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under the model, and under plain token counts."""
    return score_documents(read_table(spark, data_dir, "documents"))
