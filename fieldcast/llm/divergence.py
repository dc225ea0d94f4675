"""An audit of how much the sources of each language differ in their choice of words.

A term's price in a group is one plus its share of the group's terms in billionths, smoothed by
one. A group differs from another by the squared differences of prices over the other's price,
summed over all terms of the language, in whole numbers throughout.

A price depends on nothing but the group and how often the term stands there. So terms are counted
by pairs of such levels, not priced one by one: each term is a row with a one in the column of
every (group, level) it has, and the product of this matrix with its own transpose holds, for all
pairs of groups at once, how many terms have one level here and another there. It is built in
blocks of terms with like frequencies, which have few distinct columns. Level 0 has no column; what
it adds follows from how many terms each level has in all."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm.batches import read_table, utf8
from fieldcast.operators.positions import global_positions
from fieldcast.session import write_table

#: Documents of a language in which a term must stand to be kept.
LEAST_DOCUMENTS = 3

#: Terms that are listed for each source.
LISTED_TERMS = 200

#: Distinct terms that a task counts before it hands them on.
TASK_TERMS = 500_000

#: Terms, and columns, of one block of the matrix.
BLOCK_TERMS, BLOCK_COLUMNS = 4096, 1024

#: Letters A-Z in lower case; white space for all other ASCII characters that aren't letters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and its documents ``n_docs``, as each
    task found them; a term can have several rows."""
    schema = "lang string, source string, term binary, n bigint, n_docs bigint"

    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(list(n), pa.binary()),
                 pa.array(list(n.values()), pa.int64()), pa.array([n_docs[t] for t in n], pa.int64())],
                names=["lang", "source", "term", "n", "n_docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                n, n_docs = counts.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(_TERM_BYTES).split()
                n.update(terms)
                n_docs.update(set(terms))
            if sum(len(n) for n, _ in counts.values()) > TASK_TERMS:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    return docs.mapInArrow(count, schema).withColumn("term", F.col("term").cast("string"))


def level_products(terms: DataFrame) -> DataFrame:
    """``g``, ``a``, ``h``, ``b`` and ``n``: that many terms stand ``a`` times in group ``g`` and
    ``b`` times in group ``h``, for g < h and counts above 0. Each row is one block's part.

    ``terms`` has ``counts``, an array of (group, n) for each term."""

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        counts = batch.column("counts")
        group, n = (counts.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        bounds = np.concatenate([[0], np.cumsum(counts.value_lengths().to_numpy())])
        levels, level = np.unique(n, return_inverse=True)
        column = group * len(levels) + level
        first = 0
        while first < batch.num_rows:
            last = min(first + BLOCK_TERMS, batch.num_rows)
            while True:
                at = slice(bounds[first], bounds[last])
                columns, own = np.unique(column[at], return_inverse=True)
                if len(columns) <= BLOCK_COLUMNS or last == first + 1:
                    break
                last = first + max(1, (last - first) // 2)
            ones = np.zeros((last - first, len(columns)), np.float32)  # sums stay far below 2**24, so they are exact
            ones[np.repeat(np.arange(last - first), np.diff(bounds[first:last + 1])), own] = 1
            for i in range(0, len(columns), BLOCK_COLUMNS):
                for j in range(i, len(columns), BLOCK_COLUMNS):
                    joint = ones[:, i:i + BLOCK_COLUMNS].T @ ones[:, j:j + BLOCK_COLUMNS]
                    x, y = np.nonzero(joint)
                    one, other = columns[x + i], columns[y + j]
                    keep = one // len(levels) < other // len(levels)
                    one, other = one[keep], other[keep]
                    yield (one // len(levels), levels[one % len(levels)], other // len(levels), levels[other % len(levels)],
                           joint[x, y][keep].astype(np.int64))
            first = last

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in block], names=["g", "a", "h", "b", "n"])

    return terms.select("counts").mapInArrow(multiply, "g bigint, a bigint, h bigint, b bigint, n bigint")


def _price(n: str, total: str) -> str:
    """SQL for the price of a term that stands ``n`` times in a group; the product can exceed 64 bits."""
    return f"(1 + cast(1000000000 as decimal(10, 0)) * ({n} + 1) div {total})"


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _exact_sum(value: str) -> F.Column:
    return F.sum(F.expr(f"cast({value} as decimal(38, 0))"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed_terms: int = LISTED_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` gives each source's divergence from every other source of its language, largest
    first. Part ``term`` lists the terms that a source uses more than its language does, by what
    each adds to the divergence from the language, up to ``listed_terms``. Ties go by item.

    A term is a run of letters and non-ASCII characters, with A-Z in lower case. A language keeps
    the terms of at least ``least_documents`` of its documents; without any, its pairs have value 0.
    Null text, lang and source count as empty. Only these three columns are read, and repeated rows
    count as often as they stand there."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), utf8("text"))
    groups, _ = global_positions(docs.select("lang", "source").distinct(), ["lang", "source"], "id")
    groups = write_table(groups, "groups")
    # One shuffle serves both groupings; tasks have already added up what they saw.
    found = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    terms = write_table(
        found.join(groups, ["lang", "source"]).groupBy("lang", "term")
        .agg(F.collect_list(F.struct("id", "n")).alias("counts"), F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= least_documents), "terms")
    levels = write_table(terms.select(F.inline("counts")).groupBy("id", "n").agg(F.count("*").alias("terms")), "levels")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_n"))
    totals = levels.groupBy("id").agg(F.sum(F.col("n") * F.col("terms")).alias("n"))
    whole = lambda n: F.greatest(F.coalesce(n, F.lit(0)) + F.coalesce("kept", F.lit(0)), F.lit(1)).cast("bigint")
    groups = write_table(groups.join(langs, "lang", "left").join(totals, "id", "left").select(
        "id", "lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"), whole(F.col("n")).alias("total"),
        whole(F.col("lang_n")).alias("lang_total")).withColumn("none", F.expr(_price("0", "total"))), "groups")

    g, h = (groups.select("lang", *(F.col(c).alias(f"{x}_{c}") for c in ("id", "source", "kept", "total", "none"))) for x in "gh")
    joint = (level_products(terms.sortWithinPartitions("lang", "n"))
             .join(g.select(F.col("g_id").alias("g"), "g_total", "g_none"), "g").join(h.select(F.col("h_id").alias("h"), "h_total", "h_none"), "h")
             .select("g", "h", "n", "g_none", "h_none", F.expr(_price("a", "g_total")).alias("p"), F.expr(_price("b", "h_total")).alias("q")))

    def both_above_none(p: str, q: str, p_none: str, q_none: str) -> F.Column:
        return _exact_sum(f"n * cast({_gap(p, q)} - {_gap(p_none, q)} - {_gap(p, q_none)} + {_gap(p_none, q_none)} as decimal(20, 0))")

    joint = joint.groupBy("g", "h").agg(both_above_none("p", "q", "g_none", "h_none").alias("there"),
                                        both_above_none("q", "p", "h_none", "g_none").alias("back"))
    joint = joint.select(F.inline(F.array(F.struct(F.col("g").alias("g_id"), F.col("h").alias("h_id"), F.col("there").alias("value")),
                                          F.struct(F.col("h").alias("g_id"), F.col("g").alias("h_id"), F.col("back").alias("value")))))
    pairs = g.join(h, "lang").where("g_id != h_id")

    def one_above_none(side: str, gap: str) -> DataFrame:
        """What the levels of one side add where the other side has none of the term."""
        own = levels.withColumnRenamed("id", f"{side}_id").join(pairs, f"{side}_id").withColumn("p", F.expr(_price("n", f"{side}_total")))
        return own.groupBy("g_id", "h_id").agg(_exact_sum(f"terms * cast({gap} - {_gap('g_none', 'h_none')} as decimal(20, 0))").alias("value"))

    nowhere = pairs.select("g_id", "h_id", F.expr(f"cast(h_kept * cast({_gap('g_none', 'h_none')} as decimal(20, 0)) as decimal(38, 0))").alias("value"))
    values = reduce(DataFrame.union, [joint, one_above_none("g", _gap("p", "h_none")), one_above_none("h", _gap("g_none", "p")), nowhere])
    sums = values.groupBy("g_id", "h_id").agg(F.sum("value").cast("bigint").alias("value"))
    pair_rows = sums.join(g, "g_id").join(h.drop("lang"), "h_id").select(
        "lang", F.col("g_source").alias("source"), F.lit("pair").alias("part"), F.col("h_source").alias("item"), "value")

    own = terms.select("term", F.col("n").alias("lang_n"), F.inline("counts")).join(groups, "id").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_price("n", "total")).alias("p"),
        F.expr(_price("lang_n", "lang_total")).alias("q"))
    term_rows = own.where("p > q").withColumn("value", F.expr(_gap("p", "q"))).drop("p", "q")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pair_rows.select("*", rank).union(term_rows.select("*", rank).where(F.col("rank") <= listed_terms))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from one another, and by which terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
