"""The divergence audit against a term-by-term version, on documents made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fieldcast.llm import divergence

SCHEMA = "text string, lang string, source string, value int"


def expected(rows, listed):
    docs = [((t or ""), lang or "", source or "") for t, lang, source, _ in rows]
    counts, found_in, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        found_in[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in found_in[lang].items() if n >= 3]

        def prices(source):
            own = counts[lang, source]
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}

        gap = lambda p, q: (p - q) * (p - q) // q
        for source in sources:
            p, parts = prices(source), {}
            parts["pair"] = [(sum(gap(p[t], q[t]) for t in kept), other) for other in sources - {source} for q in [prices(other)]]
            q = prices(None)
            parts["term"] = [(gap(p[t], q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, values in parts.items():
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(values) if part == "pair" or i < listed]
    return sorted(out)


def made_up(n, seed):
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ["The", "über", "x", "日本", "Éa"] for b in ["", "cat", "dog", "É", "sun", "zz"]]
    weights = [1 / (i + 1) ** 1.5 for i in range(len(vocabulary))]
    for _ in range(n):
        source = rng.choice(["a", "a", "a", "b", "ß", "c", "", None])
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 60))
        yield rng.choice([" ", "7", ", "]).join(words), rng.choice(["en", "en", "de", None]), source, 1


CASES = {
    "several languages": [*made_up(150, 1), ("alone here", "fr", "a", 1), (None, "fr", "b", 1), ("only " * 5, "it", "a", 1), (None, None, None, None)],
    "repeated rows": [("same words here", "en", "a", 1)] * 40 + [("same Words there", "en", "b", 1)] * 3 + [("", "en", "c", 1)],
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("columns", [1024, 5])
def test_audit_matches_a_term_by_term_version(spark, name, columns, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", columns)
    found = divergence.source_divergence(spark.createDataFrame(CASES[name], SCHEMA), listed_terms=7).collect()
    assert sorted(map(tuple, found)) == expected(CASES[name], 7)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
