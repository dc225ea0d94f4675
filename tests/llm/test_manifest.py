"""The dataset manifest against a plain recursive version, on documents made up for the tests."""

import hashlib

import pytest

from fieldcast.llm.manifest import build_manifest, verify_documents

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, root string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes):
    """All levels of a tree, leaves first."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, place):
    for level in tree[:-1]:
        first = place // 16 * 16
        yield "".join(level[first:place]), "".join(level[place + 1:first + 16])
        place //= 16


def expected(rows, now):
    order = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))
    rows = sorted(rows, key=order)
    sources = list(dict.fromkeys(r[1] for r in rows))
    trees = {s: levels([leaf(r) for r in rows if r[1] == s]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    found = []
    for i, s in enumerate(sources):
        for place, row in enumerate(r for r in rows if r[1] == s):
            proof = [*siblings(trees[s], place), *siblings(top, i)]
            folded = leaf(now.get(row[0], row))
            for left, right in proof:
                folded = h(left, folded, right)
            found.append((row[0], leaf(row), trees[s][-1][0], top[-1][0], h(*(a + b for a, b in proof)), folded,
                          folded == top[-1][0]))
    return found


def rows_of(*counts):
    rows, doc_id = [], 0
    for source, n in enumerate(counts):
        for _ in range(n):
            rows.append((doc_id * 7 % 1009, None if source == 1 else f"ß{source}", "en" if doc_id % 3 else None, doc_id, f"Text {doc_id}", "x"))
            doc_id += 1
    return rows


CASES = {
    "one document": rows_of(1),
    "small sources": rows_of(1, 16, 17, 2),
    "three levels": rows_of(300, 1, 40),
    "many sources": rows_of(*[1, 2] * 18),
    "nulls and repeats": [*rows_of(5), *[(None, None, None, None, None, None)] * 40, *[(3, "a", "de", 0, "", "")] * 35],
}


@pytest.mark.parametrize("name", CASES)
def test_proofs_match_a_plain_version(spark, name):
    rows = CASES[name]
    now = {r[0]: (*r[:4], r[4].lower(), r[5]) for r in rows if r[0] is not None and r[0] % 5 == 1 and r[4]}
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = spark.createDataFrame([now.get(r[0], r) for r in rows], SCHEMA)
    key = lambda r: tuple(map(str, r))
    found = sorted(map(tuple, verify_documents(manifest, changed).collect()), key=key)
    wanted = sorted(expected(rows, now), key=key)
    assert found == wanted
    assert sum(not r[-1] for r in found) == sum(r[0] in now for r in rows)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert verify_documents(build_manifest(empty), empty).count() == 0


def test_stored_nodes_and_paths_are_not_sent_to_every_task(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'a' AS source", "'en' AS lang", "1 AS n_chars", "string(id) AS text")
    checked = verify_documents(build_manifest(docs), docs)
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [digest" not in plan
    assert "SortMergeJoin [digest" in plan
    assert checked.where("verified").count() == 300
