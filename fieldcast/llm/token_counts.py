"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A text of ordinary length is cut where white space follows a word. The tokenizers of the expected
kind, byte-level BPE, never join characters across such a place, and never look behind it, so the
count of a text is the sum of the counts of its pieces. Corpora repeat pieces far more often than
they coin them: each worker remembers counts and gives the library only new pieces.

A huge document is dealt to many tasks in chunks that overlap. The library encodes each chunk with
offsets, and two chunks are spliced at a place in their overlap where both begin a new piece: what
follows is then the same in both. Where a chunk was cut, pieces near its end may be wrong; places
within ``MARGIN`` characters of it don't count. If an overlap holds no common place, as in a very
long run of letters, the document is encoded again with wider overlaps."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm.batches import map_batches, read_table, utf8
from fieldcast.session import write_table

#: Bytes of a chunk without its overlap, and of the first overlap. A document with more bytes
#: than both is cut.
CHUNK, OVERLAP = 1 << 16, 1 << 10

#: How much wider overlaps get when chunks don't align.
WIDER = 8

#: What a tokenizer looks at behind the end of a piece: three characters, or a special token.
MARGIN = 3

#: Tokens above which a document is over the limit.
LIMIT = 1024

#: Pieces a worker remembers before it starts afresh, and the longest that it remembers.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 1_000_000, 64

#: White space as the split rule of byte-level tokenizers has it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+$")


class PieceCounts(dict):
    """Token counts by piece; a piece is encoded when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens with a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            settings = json.load(f)
        split = settings["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        special = settings["added_tokens"]
        if not plain or settings["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError(f"{tokenizer_file}: not a plain byte-level tokenizer, whose texts can be cut at white space")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A special token with white space inside would cross the places where texts are cut.
        self.whole = any(re.search(f"[{_SPACE}]", t["content"]) for t in special)
        self.margin = max([MARGIN, *(len(t["content"]) for t in special)])
        self.known = PieceCounts(self.tokenizer)

    def count(self, text: str) -> int:
        if self.whole:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.known.__getitem__, _PIECE.findall(text)))

    def places(self, chunk: bytes, at_end: bool) -> tuple[int, np.ndarray, np.ndarray]:
        """The tokens of a chunk, the byte offsets at which pieces begin, and how many tokens lie
        before each. Characters cut in two at the chunk's ends are left out; unless the chunk is
        the document's last one, so are places too close to its end."""
        data = np.frombuffer(chunk, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        first = int(starts[0]) if len(starts) else len(data)
        text = chunk[first:].decode("utf-8", "ignore")
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
        begins = np.flatnonzero(np.diff(words, prepend=-2) != 0)
        characters = np.array([a for a, _ in encoding.offsets], np.int64)[begins]
        sure = np.ones(len(begins), bool) if at_end else characters + self.margin <= len(text)
        return len(words), starts[characters[sure]], begins[sure]


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: str) -> TokenCounter:
    """The worker's counter of a tokenizer file, kept between batches and tasks."""
    return TokenCounter(tokenizer_file)


#: What tells texts apart; equal texts are encoded once.
KEY = ["n_bytes", "text_hash"]


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Each distinct text's chunks, dealt over the tasks: ``part`` begins at byte part * chunk and
    reaches ``overlap`` bytes into the next one."""
    pieces = F.expr(f"transform(sequence(0L, (n_bytes - 1 - {overlap}) div {chunk}), "
                    f"i -> substring(text, cast(i * {chunk} as int) + 1, {chunk + overlap}))")
    return texts.select(*KEY, F.posexplode(pieces).alias("part", "chunk")).groupBy(*KEY, "part").agg(F.any_value("chunk").alias("chunk"))


def spliced_counts(texts: DataFrame, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``n_tokens`` of each distinct text, from overlapping chunks; null where neighbouring chunks
    have no place in common."""

    def make():
        counter = token_counter(tokenizer_file)

        def encode(batch: pa.RecordBatch) -> dict:
            rows = []
            for n_bytes, part, data in zip(*(batch.column(c).to_pylist() for c in ("n_bytes", "part", "chunk"))):
                start = part * chunk
                n, places, before = counter.places(data, start + len(data) >= n_bytes)
                places = places + start
                left, right = places < start + overlap, places >= start + chunk
                rows.append((n, places[left], before[left], places[right], before[right]))
            columns = dict(zip(("n", "left_at", "left_n", "right_at", "right_n"), zip(*rows)))
            return {c: batch.column(c) for c in (*KEY, "part")} | columns

        return encode

    lists = ", ".join(f"{c} array<bigint>" for c in ("left_at", "left_n", "right_at", "right_n"))
    encoded = map_batches(_chunks(texts, chunk, overlap), make, f"n_bytes bigint, text_hash bigint, part int, n bigint, {lists}")
    own = Window.partitionBy(*KEY).orderBy("part")
    following = [F.lead(c).over(own).alias(f"next_{c}") for c in ("left_at", "left_n")]
    joints = encoded.select("*", *following).withColumn(
        "at", F.expr("array_min(array_intersect(right_at, next_left_at))"))
    # A chunk counts up to the place where the next one takes over, less what lies before that place there.
    tokens = F.expr("case when next_left_at is null then n "
                    "else right_n[int(array_position(right_at, at)) - 1] - next_left_n[int(array_position(next_left_at, at)) - 1] end")
    return joints.select(*KEY, tokens.alias("n")).groupBy(*KEY).agg(
        F.when(F.count("n") == F.count("*"), F.sum("n")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of
    every row, for its whole text.

    The counts are those of the ``tokenizers`` library without begin or end tokens; a special
    token's string inside a text is that token. A null or empty text has 0 bytes and 0 tokens. Only
    doc_id and text are read; each row gives a row, also where a doc_id or a whole row repeats."""
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8("text")).withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    huge = F.col("n_bytes") > chunk + overlap

    def make():
        counter = token_counter(tokenizer_file)

        def count(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                    "n_tokens": [counter.count(t.decode("utf-8", "replace")) for t in batch.column("text").to_pylist()]}

        return count

    counted = map_batches(texts.where(~huge), make, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    long_texts = texts.where(huge).withColumn("text_hash", F.xxhash64("text"))
    rows, rest, known = write_table(long_texts.drop("text"), "long-texts"), long_texts, None
    while not rows.isEmpty():
        tried = write_table(spliced_counts(rest, tokenizer_file, chunk, overlap), "spliced-counts")
        found = tried.where("n_tokens is not null")
        known = found if known is None else known.union(found)
        failed = tried.where("n_tokens is null")
        if failed.isEmpty():
            break
        rest = long_texts.join(failed, KEY, "left_semi")
        overlap *= WIDER
        chunk = max(chunk, 4 * overlap)
    if known is not None:
        counted = counted.union(rows.join(known, KEY).select("doc_id", "n_bytes", "n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The tokens of every document under a byte-level vocabulary, and whether they exceed a
    context of 1,024."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
