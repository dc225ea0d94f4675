"""Packing tokenised documents into training sequences with as little padding as possible.

How many pieces there are of each length says all that matters, and there are at most as many
lengths as a sequence has tokens. The configuration linear program over that histogram asks
how often to use each way of filling a sequence. Multiplicative weights give every length a
price, a knapsack finds the way of filling that is worth most at these prices, and the average
of all rounds solves the program. It is rounded down to whole sequences; what that leaves is
filled by the same prices, as long as pieces last. Only the histogram reaches the driver; each piece then
finds its place from its length and its number among the pieces of that length."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm.batches import map_batches, read_table, utf8
from fieldcast.llm.tokens import text_encoder
from fieldcast.session import write_table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"

#: Rounds of the multiplicative-weights method, and how strongly a round moves the prices.
ROUNDS, RATE = 24, 0.2

#: Configurations taken from one knapsack table while rounding.
CONFIGURATIONS_A_TABLE = 64


def knapsack(prices: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to ``capacity``, the length to place first in its most valuable
    filling, 0 where nothing fits. ``prices[n]`` is the value of length n, -inf if unavailable."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = prices[1:room + 1] + best[room - 1::-1] if room > 1 else prices[1:2] + best[:1]
        length = int(values.argmax())
        if values[length] > 0:
            best[room], choice[room] = values[length], length + 1
    return choice


def fillings(choice: np.ndarray, firsts: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable fillings that begin with each of ``firsts``: a row of lengths for each, ended by zeros."""
    columns, room = [firsts], capacity - firsts
    while (nxt := choice[room]).any():
        columns.append(nxt)
        room = room - nxt
    return np.stack(columns, axis=1)


def fractional_solution(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The prices of the lengths at the end, and the program's solution: ways of filling a
    sequence, as rows of lengths ended by zeros, and how often to use each, a fraction.

    Every round fills sequences at the prices so far, and lengths that are covered less than
    others become dearer. No length is used more often than ``counts`` says."""
    lengths, place = np.flatnonzero(counts), np.arange(capacity + 1)
    covered, total = np.zeros(capacity + 1), (counts * place).sum()
    prices = np.full(capacity + 1, -np.inf)
    prices[lengths] = lengths
    found, often = [], []
    for number in range(1, ROUNDS + 1):
        used = fillings(knapsack(prices, capacity), lengths, capacity)
        cover = np.bincount(used.ravel(), np.repeat(counts[lengths].astype(float), used.shape[1]), capacity + 1)
        cover[0] = 0
        scale = total / (cover * place).sum()
        covered += cover * scale
        found.append(used)
        often.append(counts[lengths] * scale)
        share = covered[lengths] / counts[lengths] / number
        prices[lengths] = lengths * np.exp(RATE * np.clip(1 - share, -1, 1) / np.sqrt(number))
    # Ways that hold the same lengths in any order are one; each is known by the sum of its lengths' random numbers.
    number_of = np.random.default_rng(capacity).integers(1, 1 << 63, capacity + 1)
    number_of[0] = 0
    _, first, same = np.unique(np.concatenate([number_of[used].sum(axis=1) for used in found]), return_index=True, return_inverse=True)
    share = np.where(counts > 0, covered / np.maximum(counts, 1), 0)  # of all rounds together
    excess = np.concatenate([share[used].max(axis=1) for used in found])[first]
    ways = [way for used in found for way in used]
    return prices, [ways[i] for i in first], np.bincount(same, np.concatenate(often)) / excess


def configurations(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths) of every way in which sequences are filled; together they use each
    length exactly as often as ``counts`` says."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    out: list[tuple[int, list[int]]] = []
    if not left.any():
        return out
    prices, ways, often = fractional_solution(left, capacity)
    for way, times in zip(ways, np.floor(often + 1e-9).astype(np.int64).tolist()):
        if not times:
            continue
        filling = way[way > 0]
        times = min(times, int((left[filling] // np.bincount(filling)[filling]).min()))
        if times and filling.sum() == capacity:  # one with room to spare may do better later
            np.subtract.at(left, filling, times)
            out.append((times, sorted(filling.tolist(), reverse=True)))
    while left.any():
        available = np.where(left > 0, prices, -np.inf)
        choice = knapsack(available, capacity)
        for _ in range(CONFIGURATIONS_A_TABLE):
            present = np.flatnonzero(left)
            if not len(present):
                break
            first = int(present[-1])
            filling, taken, room = [first], {first: 1}, capacity - first
            while room:
                length = int(choice[room])
                if not length or left[length] <= taken.get(length, 0):  # gone by now: the longest that fits
                    fitting = present[:np.searchsorted(present, room, side="right")]
                    length = next((int(n) for n in fitting[::-1] if left[n] > taken.get(int(n), 0)), 0)
                if not length:
                    break
                filling.append(length)
                taken[length] = taken.get(length, 0) + 1
                room -= length
            times = min(int(left[n]) // k for n, k in taken.items())
            for n, k in taken.items():
                left[n] -= times * k
            out.append((times, sorted(filling, reverse=True)))
    return out


class Places:
    """Where the n-th piece of a length goes."""

    def __init__(self, counts: np.ndarray, capacity: int):
        rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
        for times, filling in configurations(counts, capacity):
            offset = 0
            for length in dict.fromkeys(filling):
                each = filling.count(length)
                rows.append((length, used[length], each, sequence, offset))
                used[length] += times * each
                offset += each * length
            sequence += times
        self.sequences = sequence
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = (table[:, 0] << 48) + table[:, 1]
        self.table = table

    def find(self, lengths: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence numbers and offsets."""
        row = self.table[np.searchsorted(self.keys, (lengths << 48) + nth, side="right") - 1]
        copy, slot = np.divmod(nth - row[:, 1], row[:, 2])
        return row[:, 3] + copy, row[:, 4] + slot * lengths


def tokenised_pieces(docs: DataFrame, capacity: int, tokenizer_file: str, end_id: int) -> DataFrame:
    """Every document's ids with ``end_id`` behind them, cut only where they exceed
    ``capacity``. ``nth`` numbers a task's pieces of each length."""
    end = int(end_id).to_bytes(4, "little")

    def make():
        encoder, seen, part = text_encoder(tokenizer_file), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()

        def cut(batch: pa.RecordBatch) -> dict:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    n = len(own) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(own), part, int(seen[n])))
                    seen[n] += 1
            return dict(zip((c.split()[0] for c in PIECES.split(", ")), zip(*rows)))

        return cut

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), utf8("text")), make, PIECES)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document piece with its ``sequence_id`` and its ``offset`` there; the pieces of a
    sequence follow each other without gaps and have at most ``capacity`` tokens.

    A null or empty text is one end id. Only doc_id and text are read, every row is packed,
    repeated rows too, and an empty table gives no sequences."""
    pieces = write_table(tokenised_pieces(docs, capacity, tokenizer_file, end_id), "pieces")
    counts = pieces.groupBy("length", "part").count()
    order = Window.partitionBy("length").orderBy("part")  # a row for each task at most
    before = counts.select("length", "part", (F.sum("count").over(order) - F.col("count")).alias("before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(Places(histogram, capacity))

    def make():
        known = places.value

        def place(batch: pa.RecordBatch) -> dict:
            columns = {n: batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            nth = batch.column("nth").to_numpy() + batch.column("before").to_numpy()
            columns["sequence_id"], columns["offset"] = known.find(columns["length"].to_numpy(), nth)
            return columns

        return place

    return map_batches(pieces.join(before, ["length", "part"]), make,
                       "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                       "sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file)
