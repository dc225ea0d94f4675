"""License scans by template matching.

A template is compiled into an automaton over words: optional wording can be stepped over,
replaceable wording takes any words up to a number, and all other words must stand exactly as
in the template. The automaton starts wherever a text has the template's first word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm.batches import map_batches, read_table, utf8
from fieldcast.llm.license_templates import PHRASES, TEMPLATES

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"\[\[|\]\]|\{\{\s*\d+\s*\}\}")


@dataclass
class TemplateAutomaton:
    """``words[s]`` takes state s to s + 1, None being any word; ``skips[s]`` are the states
    reached from s without a word; ``mandatory[s]`` counts the mandatory words before s."""

    words: list[bytes | None]
    skips: list[list[int]]
    mandatory: list[int]

    def reach(self, state: int) -> set[int]:
        """The state and those that it leads to without a word."""
        found, open_states = {state}, [state]
        while open_states:
            for other in self.skips[open_states.pop()]:
                if other not in found:
                    found.add(other)
                    open_states.append(other)
        return found

    def match(self, words: list[bytes], start: int) -> float:
        """1 if the template's wording stands at ``start``, else the share of its mandatory
        words that were read before the text departed from it."""
        end, furthest, states = len(self.words), 0, self.reach(0)
        for at in range(start, len(words) + 1):
            if end in states:
                return 1.0
            furthest = max([furthest, *(self.mandatory[s] for s in states)])
            if at == len(words) or not states:
                break
            states = {t for s in states if s < end and self.words[s] in (None, words[at]) for t in self.reach(s + 1)}
        return min(furthest / self.mandatory[end], 0.99)


def compile_template(template: str) -> TemplateAutomaton:
    """The automaton of a template, which must begin with a mandatory word and may not nest
    optional regions."""
    words: list[bytes | None] = []
    skips: list[list[int]] = [[]]
    mandatory, opened = [0], None

    def step(word: bytes | None, counts: bool) -> None:
        words.append(word)
        skips.append([])
        mandatory.append(mandatory[-1] + counts)

    at = 0
    for mark in [*MARKUP.finditer(template), None]:
        for word in WORD.findall(template[at:mark.start() if mark else None].encode().lower()):
            step(word, opened is None)
        if mark is None:
            break
        at = mark.end()
        if mark[0] == "[[":
            opened = len(words)
        elif mark[0] == "]]":
            skips[opened].append(len(words))
            opened = None
        else:
            for _ in range(int(mark[0].strip("{} "))):
                step(None, False)
                skips[-2].append(len(words))
    if opened is not None or not words or skips[0] or words[0] is None:
        raise ValueError(f"a template must begin with a mandatory word and close its regions: {template[:60]!r}")
    return TemplateAutomaton(words, skips, mandatory)


class LicenseScanner:
    """Phrases and templates by their first word."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.by_first: dict[bytes, list[tuple[str, bool, TemplateAutomaton]]] = {}
        named = [(label, True, text) for label, text in phrases.items()]
        named += [(label, False, text) for label, texts in templates.items() for text in texts]
        for label, is_phrase, text in named:
            automaton = compile_template(text)
            self.by_first.setdefault(automaton.words[0], []).append((label, is_phrase, automaton))

    def scan(self, text: bytes) -> tuple:
        """(words, phrase starts, phrase labels, template labels, score) of a text."""
        text = text.lower()
        words = WORD.findall(text)
        starts, phrases, labels, score = [], set(), set(), 0.0
        for first, automata in self.by_first.items():
            if first not in text:
                continue
            at = -1
            for _ in range(words.count(first)):
                at = words.index(first, at + 1)
                for label, is_phrase, automaton in automata:
                    share = automaton.match(words, at)
                    if is_phrase and share == 1:
                        starts.append(at)
                        phrases.add(label)
                        score = max(score, 0.5)
                    elif not is_phrase:
                        if share == 1:
                            labels.add(label)
                        score = max(score, share)
        return len(words), starts, phrases, labels, score


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Licenses that each whole text names or quotes.

    ``n_base``, ``first_word`` and ``last_word`` are about places of the phrases,
    ``base_labels`` are their labels and ``labels`` those of phrases and accepted templates.
    ``score`` is 1 for an accepted template, else the largest share of a template's mandatory
    wording that was read, at least 0.5 where a phrase stands. A null or empty text has no
    words and no labels. Only doc_id and text are read; every row gives a row."""
    phrases, templates = phrases or PHRASES, templates or TEMPLATES

    def make():
        scanner = LicenseScanner(phrases, templates)

        def scan(batch: pa.RecordBatch) -> dict:
            found = [scanner.scan(t) for t in batch.column("text").to_pylist()]
            return {
                "doc_id": batch.column("doc_id"),
                "n_words": [n for n, *_ in found],
                "n_base": [len(starts) for _, starts, *_ in found],
                "first_word": [min(starts, default=None) for _, starts, *_ in found],
                "last_word": [max(starts, default=None) for _, starts, *_ in found],
                "base_labels": [",".join(sorted(base)) for _, _, base, _, _ in found],
                "labels": [",".join(sorted(base | more)) for _, _, base, more, _ in found],
                "score": [float(score) for *_, score in found],
            }

        return scan

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), utf8("text")), make,
                       "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                       "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
