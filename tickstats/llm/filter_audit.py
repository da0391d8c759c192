"""How quality filters interact: what each removes in every order in which they could run.

A document fails a set of filters, and the first of them in an order removes it.
Orders are numbered as the permutations of the filters in lexicographic order
(their Lehmer rank). All orders that begin with the same filters are then one
interval of ranks. So for a failing set, the orders in which a given filter removes
at a given step are a few intervals: one for each way to begin with filters that
the document passes, followed by that filter. Counts are added where an interval
starts and taken off where it ends; a running sum over the ranks gives the totals
of all orders at once.

Documents are reduced to counts by failing set before anything else, so only the
few counts of each part of the corpus meet the orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
#: What an order is charged with, and the count that it comes from.
MEASURES = {"removed": "documents", "good_lost": "good", "toxic_lost": "toxic"}


def removal_intervals(filters: str) -> list[tuple[int, int, str, int, int]]:
    """(failing set, step, filter, first rank, end rank) of all intervals of orders in which the filter removes at that step.

    Bit k of a failing set stands for the k-th filter. The filters are named by
    letters in ascending order.
    """
    size, out = len(filters), []
    for step in range(1, size + 1):
        width = factorial(size - step)  # orders that share their first `step` filters
        for k, order in enumerate(permutations(filters, step)):  # in lexicographic order, so the k-th beginning has the k-th interval
            passed = sum(1 << filters.index(f) for f in order[:-1])
            own = 1 << filters.index(order[-1])
            out += [(failed, step, order[-1], k * width, (k + 1) * width) for failed in range(1 << size) if failed & own and not failed & passed]
    return out


def audit_filter_orders(failures: DataFrame, filters: str) -> DataFrame:
    """A row for each part, order of the filters and step, zeros included.

    `failures` holds counts: `part`, `failed` (the failing set, see
    `removal_intervals`), `documents`, `good` and `toxic`; rows of the same part and
    set add up. For the step's filter the result says how many documents are
    `kept` after it, `removed` by it, `redundant` (failing it, but removed before),
    `unique_fails` (failing nothing else), `good_lost`, `toxic_lost`, and `shapley`,
    its removals summed over all orders. An empty table gives an empty table.
    """
    orders, places = ["".join(p) for p in permutations(filters)], range(len(filters))
    counts = failures.groupBy("part", "failed").agg(*(F.sum(c).cast("long").alias(c) for c in MEASURES.values()))
    names = "failed", "step", "filter", "first", "end"
    columns = dict(zip(names, map(list, zip(*removal_intervals(filters)))))
    intervals = failures.sparkSession.createDataFrame(pa.table(columns))  # its size depends on the number of filters only
    ends = F.explode(F.array(*(F.struct(F.col(at).alias("rank"), F.lit(sign).alias("sign")) for at, sign in (("first", 1), ("end", -1)))))
    changes = (counts.join(F.broadcast(intervals), "failed").select("part", "step", ends.alias("change"), *MEASURES.values())
               .groupBy("part", "step", F.col("change.rank").alias("rank")).agg(*(F.sum(F.col(c) * F.col("change.sign")).alias(to) for to, c in MEASURES.items())))

    fails = lambda condition: F.sum(F.when(condition, F.col("documents")).otherwise(0))
    parts = counts.groupBy("part").agg(
        F.sum("documents").alias("documents"), F.array(*(fails(F.col("failed").bitwiseAND(1 << k) > 0) for k in places)).alias("fails"),
        F.array(*(fails(F.col("failed") == 1 << k) for k in places)).alias("alone"))
    own = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), 1)) - 1
    steps = (parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1)))).withColumn("filter_order", F.lit(orders)[F.col("rank")])
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))).withColumn("own", own))
    through = Window.partitionBy("part", "step").orderBy("rank")  # as many rows as there are orders
    totals = steps.join(changes, ["part", "step", "rank"], "left").withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(through) for c in MEASURES})
    gone = F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))
    return totals.select("part", "filter_order", "step", (F.col("documents") - gone).alias("kept"), "removed",
                         (F.col("fails")[F.col("own")] - F.col("removed")).alias("redundant"), F.col("alone")[F.col("own")].alias("unique_fails"),
                         "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of documents by language (`part`, empty if null) and failing set, for `audit_filter_orders` with filters ABCDE.

    A: under 100 words. B: under 80% of the words distinct. C: over 10% of the
    characters capitals A-Z. D: holds one of #$%&*|. E: an earlier document, by
    doc_id, has the same text; a null doc_id comes before all others, and rows of one
    doc_id are not copies of each other. A null text is empty. Labels of quality 1
    count as good, of toxic 1 as toxic; documents without labels as neither.
    """
    text = F.coalesce("text", F.lit(""))
    marked = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("long")).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    distinct, capitals = F.size(F.array_distinct("words")), F.length(F.regexp_replace("text", "[^A-Z]++", ""))
    fails = [F.size("words") < 100, 100 * distinct < 80 * F.size("words"), 100 * capitals > 10 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    failed = sum((F.when(condition, 1 << k).otherwise(0) for k, condition in enumerate(fails)), F.lit(0))
    rows = rows.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("text_key")).join(marked, "doc_id", "left")

    # copies of a text are counted where they are before they meet, so a text that a third of the documents share is a few rows
    alike = ["text_key", "part", "failed", "good", "toxic"]
    copies = (rows.groupBy("doc_id", *alike).agg(F.count("*").alias("documents"))
              .groupBy(*alike).agg(F.sum("documents").alias("documents"), F.min(F.struct("doc_id", "documents")).alias("least")))
    earliest = F.min(F.struct("least.doc_id")).over(Window.partitionBy("text_key"))["doc_id"]
    first = F.when(F.col("least.doc_id").eqNullSafe(earliest), F.col("least.documents")).otherwise(0)
    split = F.explode(F.array(F.struct("failed", F.col("first").alias("documents")),
                              F.struct(F.col("failed").bitwiseOR(16).alias("failed"), (F.col("documents") - F.col("first")).alias("documents"))))
    return (copies.withColumn("first", first).select("part", "good", "toxic", split.alias("counted")).where("counted.documents > 0")
            .select("part", "counted.failed", "counted.documents", *((F.coalesce(c, F.lit(0)) * F.col("counted.documents")).alias(c) for c in ("good", "toxic"))))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in all 120 orders."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return audit_filter_orders(document_failures(*tables), "ABCDE")
