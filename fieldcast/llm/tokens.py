"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

The tokenizers of the expected kind drop white space and never join characters across it, so
a text's ids are those of its white-space separated chunks, one after the other. Corpora
repeat chunks far more often than they coin them: each worker remembers the ids of the chunks
it has met and gives the library only new ones."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from functools import lru_cache

#: Chunks a worker remembers before it starts afresh, about 150 MB.
REMEMBERED_CHUNKS = 1_000_000

#: ASCII punctuation that can stand behind a word. The apostrophe is missing: it starts pieces such as "'s".
_TAIL = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'

#: Words that show whether a tokenizer's model can be asked directly for the ids of a word.
_PROBES = ("the", "WORTHLESS", "übung", "É", "straße", "éte", "слово", "語", "abcdefghijklmnop")


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte: itself where
    it is printable Latin-1, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkIds(dict):
    """Ids by lower-cased chunk of UTF-8 text; a chunk is encoded when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.characters = _byte_characters()
        self.direct = True
        self.direct = all(self.word(p.encode()) in (None, self.whole(p.encode())) for p in _PROBES)

    def whole(self, text: bytes) -> bytes:
        """The ids of any text, from the tokenizer's whole pipeline."""
        return array("I", self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()

    def word(self, chunk: bytes) -> bytes | None:
        """The ids of a chunk that is one word of letters, from the tokenizer's model itself,
        which is several times as fast as its pipeline; None for other chunks."""
        text = chunk.decode("utf-8", "replace")
        if text.isascii():
            text = text.lower()
        else:
            text = "".join([c.lower() for c in unicodedata.normalize("NFC", text)])
        if not text.isalpha():
            return None
        if not text.isascii():
            text = "".join([self.characters[b] for b in text.encode()])
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.word(chunk) if self.direct else None
        if ids is None:
            word = chunk.rstrip(_TAIL)
            if word and len(word) < len(chunk) and word.decode("utf-8", "replace")[-1].isalpha():
                ids = self[word] + self[chunk[len(word):]]  # separate pieces to the tokenizer
            else:
                ids = self.whole(chunk)
        self[chunk] = ids
        return ids


class TextEncoder:
    """Encodes UTF-8 texts with one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special_like = re.compile("|".join(map(re.escape, special)).encode() or b"(?!)", re.IGNORECASE)
        self.known = ChunkIds(self.tokenizer)

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a whole text as bytes; a null text has none."""
        if not text:
            return b""
        if self.special_like.search(text):
            return self.known.whole(text)  # lower-casing could turn ordinary text into a special token
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = ChunkIds(self.tokenizer)
        return b"".join(map(self.known.__getitem__, text.lower().split()))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder of a tokenizer file, kept between batches and tasks."""
    return TextEncoder(tokenizer_file)
