"""What each of five quality filters contributes, in whichever order they run.

A document either fails a filter or not, whatever ran before. So one table that counts, for every set
of filters, the documents the set removes tells what each step of each order removes. The share a
filter has in all orders together is its Shapley value; it comes from a weighted least-squares fit
of a sum of shares to those 32 counts, held to the total and solved in whole fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import materialize

FILTERS = "ABCDE"
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """Bits 0 to 3: which of the filters A to D a text fails.

    A: fewer than 200 words. B: less than half of its words are distinct. C: more than 3 % of its
    characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
              100 * capitals.cast("long") > 3 * F.length(text).cast("long"), text.rlike(r"[#$%&*|]")]
    return sum((f.cast("int") * (1 << bit) for bit, f in enumerate(failed)), F.lit(0))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (language), ``failed`` (one bit per filter), ``good`` and ``toxic`` of every document.

    Filter E fails a document whose text a document of smaller ``doc_id`` has too. A null text counts
    as empty and a null ``lang`` as ''. Rows without an id are never copies and have no label;
    repeated labels count as set if one of them is.
    """
    text = F.coalesce("text", F.lit(""))
    judged = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        text_failures(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("text_key")))
    # Joined on the id too, so that thousands of copies of one text don't meet in one task.
    first = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (judged.join(first, ["text_key", "doc_id"], "left").join(marks, "doc_id", "left")
            .select("part", (F.col("failed") + copy.cast("int") * 16).alias("failed"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def removals(failed: dict[int, int]) -> list[int]:
    """How many documents each set of filters removes, given how many fail exactly each set."""
    return [sum(n for own, n in failed.items() if own & coalition) for coalition in range(1 << len(FILTERS))]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """The filters' shares: the best fit to ``removed`` (by set of filters) that adds up to the total.

    Minimizes the squared errors under the Shapley kernel's weights. The normal equations, with one
    more for the total, are solved exactly.
    """
    players = len(removed).bit_length() - 1
    rows = [[Fraction(0)] * players + [Fraction(1), Fraction(0)] for _ in range(players)]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if coalition >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removed[coalition]
    rows.append([Fraction(1)] * players + [Fraction(0), Fraction(removed[-1])])
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows[:players]]


def order_steps(every: list[int], good: list[int], toxic: list[int], total: int) -> Iterator[tuple]:
    """One row per order of the filters and step, from the three tables of removals."""
    full = len(every) - 1
    shares = [int(share * factorial(len(FILTERS))) for share in shapley_values(every)]
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, at in enumerate(order, 1):
            after = before | 1 << at
            removed = every[after] - every[before]
            yield ("".join(FILTERS[i] for i in order), step, total - every[after], removed, every[1 << at] - removed,
                   every[full] - every[full & ~(1 << at)], good[after] - good[before], toxic[after] - toxic[before],
                   shares[at])
            before = after


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    tables = [removals(counts["rows"].where(of, 0).groupby(counts["failed"]).sum().to_dict())
              for of in (counts["rows"] > 0, counts["good"], counts["toxic"])]
    steps = pd.DataFrame(order_steps(*tables, int(counts["rows"].sum())),
                         columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                  "good_lost", "toxic_lost", "shapley"])
    steps.insert(0, "part", counts["part"].iloc[0])
    return steps


def audit_filters(judged: DataFrame) -> DataFrame:
    """Per part, order of the five filters and step: what the step's filter does there.

    ``judged`` holds ``part``, ``failed`` (bit i: fails filter i), ``good`` and ``toxic`` per document.
    Counts: ``kept`` after the step, ``removed`` in it, ``redundant`` (fail its filter but were removed
    before), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed in it)
    and ``shapley`` (removed by its filter, over all orders together). Only counts by part
    and failed set, at most 128 rows a part, leave Spark's aggregation. No documents, no rows.
    """
    counts = judged.groupBy("part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy("part").applyInPandas(_audit_part, STEPS)
