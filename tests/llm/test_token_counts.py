"""Token counts against the library's own, on texts made up for the tests."""

import os
import random

import pytest

from fieldcast.llm import token_counts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PARTS = ["word", "it's", "we're", " ", "  ", "   ", "\n", "\t\n", " ", "\x1c", "\x85", "　", "ß", "日本語", "é", "é", "123", "½",
         "<|endoftext|>", "<|endof", "text|>", "'", "'r", "!?", "🙂", "A" * 70, "\x00", "|", "<"]


def made_up(n, seed):
    return "".join(random.Random(seed).choices(PARTS, k=n))


TEXTS = [None, "", " ", "\n", "word", made_up(20, 1), made_up(3000, 2), made_up(3000, 2), "x" * 9000, " " * 7000 + "end", "é" * 5000,
         "<|endoftext|>" * 900, *(made_up(200, s) for s in range(10, 60))]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 10), (400, 100), (200, 20)])
def test_counts_are_those_of_the_library(spark, library, chunk, overlap):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, TEXTS[6], 0), (6, TEXTS[6], 0), (4, "word", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    found = token_counts.count_tokens(docs, TOKENIZER, limit=50, chunk=chunk, overlap=overlap).collect()
    wanted = [(i, len((t or "").encode()), library(t), library(t) > 50) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=lambda r: (r[0] or -1, r[1])) == sorted(wanted, key=lambda r: (r[0] or -1, r[1]))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(os.path.join(os.path.dirname(TOKENIZER), "word_bpe_49k.json"))
