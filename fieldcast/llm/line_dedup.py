"""Removal of passages that stood earlier in the corpus.

Three consecutive lines are a window. A window that has been seen before, in this document or
in one with a smaller id, is a repeat; what repeats cover is taken out of the text.

Web text often has a whole section in one line, and copied passages begin and end anywhere in
it. So long lines are wrapped: of any ``WRAP`` consecutive words in a line, the line also ends
behind the one whose hash, taken with the word before it, is smallest. Equal passages are thus
wrapped alike wherever they stand, but for their edges, and no piece is longer than ``WRAP``
words: whatever is copied from 4 * WRAP + 2 words on holds a whole window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldcast.llm.batches import read_table, utf8
from fieldcast.llm.words import Words, group_hashes, hash_words, mixed

#: The most words between two places where a line is wrapped; on average it is about half as many.
WRAP = 12

#: Windows with wrapped lines repeat by chance if they have fewer words, so they take in further
#: lines until they have as many.
LEAST_WORDS = 8

#: Windows that a task compares among themselves before it hands them on.
TASK_WINDOWS = 4_000_000

#: Multiplier of the hashes of word runs, and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)

WINDOWS = "window bigint, repeated boolean, doc_id bigint, first bigint, after bigint"


def _extreme(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of each ``WRAP`` consecutive values."""
    size = 1
    while size < WRAP:
        step = min(size, WRAP - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def _wrapped(words: Words, own_end: np.ndarray) -> np.ndarray:
    """Whether a line is wrapped behind each word. Only what stands in the line matters."""
    line = np.cumsum(own_end) - own_end
    before = np.concatenate([[np.uint64(0)], np.where(own_end, np.uint64(0), words.hash)[:-1]])
    rank = mixed(before * np.uint64(3) + words.hash) | np.uint64(1)
    if len(rank) < WRAP:
        return np.zeros(len(rank), bool)
    smallest = np.where(line[:len(line) - WRAP + 1] == line[WRAP - 1:], _extreme(np.minimum, rank), np.uint64(0))
    beyond = np.zeros(WRAP - 1, np.uint64)
    return ~own_end & (_extreme(np.maximum, np.concatenate([beyond, smallest, beyond])) == rank)


def _own_windows(words: Words, own_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word, word after it) of every three lines as the text has them."""
    bounds = np.concatenate([[0], np.flatnonzero(own_end) + 1])
    hashes = group_hashes(words.hash, bounds[:-1])
    three = mixed(mixed(hashes[:-2] * np.uint64(5) + hashes[1:-1]) * np.uint64(5) + hashes[2:])
    return three, bounds[:-3], bounds[3:]


def _wrapped_windows(words: Words, own_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same of every three lines or more, of ``LEAST_WORDS`` at least, of which one is wrapped."""
    wrapped = _wrapped(words, own_end)
    bounds = np.concatenate([[0], np.flatnonzero(own_end | wrapped) + 1])
    begin = np.arange(len(bounds))
    end = np.maximum(begin + 3, np.searchsorted(bounds, bounds + LEAST_WORDS))
    begin, end = begin[end < len(bounds)], end[end < len(bounds)]
    breaks = np.concatenate([[0, 0], np.cumsum(wrapped[bounds[1:] - 1])])
    some = breaks[end + 1] > breaks[begin]
    first, after = bounds[begin[some]], bounds[end[some]]
    n = len(words.hash)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * np.cumprod(np.full(n, STEP, np.uint64)))])
    return mixed((sums[after] - sums[first]) * np.cumprod(np.full(n, BACK, np.uint64))[first]), first, after


def line_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, first byte, byte after it) of every window; the bytes count from the text's
    beginning.

    Three lines as the text has them are a window however short they are."""
    n = len(words.hash)
    if n < 3:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    line_breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    following = np.append(words.first[1:], len(words.data))
    own_end = line_breaks[following] > line_breaks[words.after]
    own_end[:-1] |= words.text[1:] != words.text[:-1]
    own_end[-1] = True
    window, first, after = map(np.concatenate, zip(_own_windows(words, own_end), _wrapped_windows(words, own_end)))
    whole = words.text[first] == words.text[after - 1]
    window, first, after = window[whole], first[whole], after[whole]
    text, following = words.text[first], np.minimum(after, n - 1)
    stop = words.first[following]  # up to the next line of the same text
    last = (after == n) | (words.text[following] != text)
    stop[last] = words.texts[text[last] + 1]
    return window, text, words.first[first] - words.texts[text], stop - words.texts[text]


def _first_seen(window: np.ndarray, doc: np.ndarray, first: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    """A task's windows, those that repeat an earlier one of the task merged into spans."""
    order = np.lexsort((first, doc))
    window, doc, first, after = window[order], doc[order], first[order], after[order]
    seen = np.zeros(len(window), bool)
    seen[np.unique(window, return_index=True)[1]] = True
    again = np.flatnonzero(~seen)
    # A window may end behind the next one, so spans reach as far as any of theirs; documents lie apart.
    base = np.cumsum(np.diff(doc[again], prepend=doc[again[:1]]) != 0) << 32
    reach = np.maximum.accumulate(base + after[again])
    apart = np.ones(len(again), bool)
    apart[1:] = (base + first[again])[1:] > reach[:-1]
    apart[1:] |= base[1:] != base[:-1]
    begins = np.flatnonzero(apart)
    ends = np.append(begins[1:], len(again))[:len(begins)] - 1
    span_doc, span_first, span_after = doc[again[begins]], first[again[begins]], (reach - base)[ends]
    # Spans need no partner: a key of their own keeps them from meeting in one task.
    key = mixed(span_doc.astype(np.uint64) * np.uint64(0x10001) + span_first.astype(np.uint64))
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([window[seen], key]).view(np.int64)),
        pa.array(np.concatenate([np.zeros(seen.sum(), bool), np.ones(len(begins), bool)])),
        *(pa.array(np.concatenate(pair)) for pair in ((doc[seen], span_doc), (first[seen], span_first),
                                                      (after[seen], span_after)))],
        names=[c.split()[0] for c in WINDOWS.split(", ")])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the byte ranges covered by windows that occurred earlier.

    A task hands on each window once at most, so a line that half the corpus shares gives no
    more rows than there are tasks."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for start, words in hash_words(batch.column("text")):
                window, text, first, after = line_windows(words)
                held.append((window, ids[start + text], first, after))
                size += len(window)
            if size >= TASK_WINDOWS:
                yield _first_seen(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield _first_seen(*map(np.concatenate, zip(*held)))

    rows = docs.select(F.col("doc_id").cast("bigint"), utf8("text")).mapInArrow(windows, WINDOWS)
    place = F.struct("doc_id", "first")
    earliest = F.min(place).over(Window.partitionBy("window", "repeated"))
    return (rows.withColumn("earliest", earliest).where(F.col("repeated") | (place > F.col("earliest")))
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "after")).alias("spans")))


@F.arrow_udf(StringType())
def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given byte ranges, which may overlap."""
    out = []
    for t, cut in zip(text, spans):
        t, cut = t.as_py(), cut.as_py()
        if cut:
            kept, at = [], 0
            for first, after in sorted((s["first"], s["after"]) for s in cut):
                kept.append(t[at:first] if first > at else b"")
                at = max(at, after)
            t = b"".join([*kept, t[at:]])
        out.append(None if t is None else t.decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, each text without the lines of windows that occurred earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same document.
    Texts of fewer than three lines stay as they are, and so do null and empty ones. A document
    whose whole text occurred earlier keeps its row with an empty text. Rows that share a
    doc_id count as one place: what repeats only between them stays."""
    spans = repeated_spans(docs).withColumnsRenamed({"doc_id": "__doc_id", "spans": "__spans"})
    joined = docs.join(spans, F.col("doc_id") == F.col("__doc_id"), "left")
    text = _without(F.col("text").cast("string").cast("binary"), F.col("__spans"))
    return joined.withColumn("text", text).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that occurred earlier in the corpus, and how many
    bytes of each were removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.octet_length("text").alias("n_bytes"))
    out = remove_repeated_lines(docs)
    return out.select("doc_id", "text", (F.col("n_bytes") - F.octet_length("text")).alias("removed_bytes"))
