"""Benchmark decontamination: which documents hold passages of benchmark items.

Items are cut into windows of consecutive words and all windows are searched at once with the
Wu-Manber method, words taking the place of characters. A table tells for each block of words
how far the search may move on before a window can end; most positions of a clean document are
never looked at. Where a block ends some window, the block's bucket of windows is compared
with the text itself, so every reported occurrence is exact."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm.batches import map_batches, read_table, utf8
from fieldcast.session import write_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Words of a block in the shift table.
BLOCK_WORDS = 3

#: Bytes of benchmark text searched for in one pass. A larger benchmark takes several passes. The
#: tables of a pass take about a hundred times as much memory in every worker.
PASS_BYTES = 2 << 20


def words_of(text: bytes | None) -> tuple[bytes, ...]:
    """Lower-cased (A-Z) words of letters, digits and non-ASCII characters."""
    return tuple(WORD.findall(text.lower())) if text else ()


class WindowSearch:
    """All windows of one length: shift table, and buckets by last block."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: int | None) -> None:
        for end in range(self.block, self.length + 1):
            block, shift = window[end - self.block:end], self.length - end
            self.shifts[block] = min(shift, self.shifts.get(block, shift))
        self.buckets[block].setdefault(window, set()).add(item)

    def occurrences(self, words: tuple[bytes, ...]):
        """(start, items) of every place where a window stands."""
        length, size, shifts = self.length, self.block, self.shifts
        unseen = length - size + 1
        end = length
        while end <= len(words):
            block = words[end - size:end]
            shift = shifts.get(block, unseen)
            if shift:
                end += shift
                continue
            items = self.buckets[block].get(words[end - length:end])
            if items:
                yield end - length, items
            end += 1


def compile_searches(items: list[tuple[int | None, bytes | None]], window_words: int) -> list[WindowSearch]:
    """One search for each length of window that the items have."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            searches.setdefault(length, WindowSearch(length)).add(words[start:start + length], item)
    return list(searches.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


FOUND = "doc_id bigint, text binary, n_words bigint, spans array<struct<first: bigint, after: bigint>>, items array<bigint>"


def find_items(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
               pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The benchmark items that each document holds: ``doc_id``, ``n_words``, ``spans`` of the
    words inside any occurrence, and the ``items`` that occur.

    An item of fewer than ``window_words`` words is one window; items and documents without
    words match nothing. Every row of ``docs`` gives one row, repeated rows included. Items
    without an id count in ``spans`` but not in ``items``. Of the columns, only doc_id and text
    (benchmark: item_id and text) are read.

    Each pass sends at most about ``pass_bytes`` of benchmark text to the workers; what is
    found adds up over the passes."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint"), utf8("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // pass_bytes
    found = docs.select(F.col("doc_id").cast("bigint"), utf8("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.expr("cast(array() as array<struct<first: bigint, after: bigint>>)").alias("spans"),
                        F.expr("cast(array() as array<bigint>)").alias("items"))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        searches = spark.sparkContext.broadcast(
            compile_searches([(r["item_id"], bytes(r["text"])) for r in part], window_words))
        found = map_batches(found, _search(searches, last=number == passes - 1), FOUND)
        if number < passes - 1:
            found = write_table(found, "benchmark-pass")
    return found.drop("text")


def _search(searches, last: bool):
    def make():
        patterns = searches.value

        def search(batch: pa.RecordBatch) -> dict:
            rows = batch.to_pydict()
            counts, all_spans, all_items = [], [], []
            for text, spans, items in zip(rows["text"], rows["spans"], rows["items"]):
                words = words_of(text)
                spans, items = [(s["first"], s["after"]) for s in spans], set(items)
                for pattern in patterns:
                    for start, ids in pattern.occurrences(words):
                        spans.append((start, start + pattern.length))
                        items |= ids
                counts.append(len(words))
                all_spans.append([{"first": a, "after": b} for a, b in merged(spans)])
                all_items.append(sorted(items - {None}))
            return {"doc_id": rows["doc_id"], "text": [None] * len(counts) if last else rows["text"],
                    "n_words": counts, "spans": all_spans, "items": all_items}

        return search

    return make


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns."""
    hit = find_items(docs, benchmark).where(F.size("spans") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in passages of benchmark items, and which
    items those are, as their number and a digest of their sorted ids."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["after"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
