"""Quality rules: counts that mark broken texts, and robust outliers among the rest.

Every text gets a few statistics, all by DataFrame functions. For each language
and source, the minimum-covariance-determinant method estimates what is usual
there: it looks for the majority of documents whose statistics have the tightest
covariance, so junk cannot widen the norm that judges it. The search begins from
two first guesses, narrows each until the determinants stop falling, and takes
for each group the one with the least determinant. Documents far from that centre
by Mahalanobis distance are rejected.

All groups are estimated together by grouped aggregations (partial sums first, so
a source with a third of all rows costs no more than others). A small group
leans on its language, and that on the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.session import shared_dir
from tickstats.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS, MOST_REPEATED = 20, 30

#: Transformed statistics: scale-free and close to symmetric for ordinary prose.
VECTOR = ["word_length", "symbols", "capitals", "doubled"]
CORE = 0.75
#: The search ends when a step lowers the mean logarithm of the determinants by less than this.
LEAST_FALL = 0.02
GROUP = ["group_lang", "group_source"]
#: Rows' worth of its parent that a group's estimate leans on.
LEAN = 100.0
#: Statistics of prose differ by at least this much (standard deviations), however uniform a group is.
FLOOR = [0.05, 0.25, 0.25, 0.25]
#: Squared distance beyond which a document is an outlier. Real statistics have longer tails than a Gaussian's.
FAR = 45.0
#: Numbers of this many groups are broadcast (some 20 MB); beyond it each group is joined in parts.
BROADCAST_GROUPS, PARTS = 100_000, 32


def let(value: Column, body) -> Column:
    """`body(value)` with the value computed once, also where the body uses it inside other functions."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column) -> Column:
    """Words (given by hashes, in order) inside any WINDOW-word window that occurs at least twice in the text.

    Windows are sorted by hash, so a text of n words takes n log n steps.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1),
                          lambda i: F.struct(F.xxhash64(F.slice(hashes, i, WINDOW)).alias("h"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(F.transform(twice, lambda x: x["at"])), start,
                           lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n")),
                           lambda acc: acc["n"])

    return F.when(F.size(hashes) > WINDOW, let(F.array_sort(windows), covered)).otherwise(0)


def text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `n_capitals` and `n_doubled` (long) of every whole text.

    Doubled words are those equal to the one before.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))
    counts = let(F.transform(split, lambda w: F.xxhash64(w)), lambda hashes: F.struct(
        F.size(hashes).alias("n_words"), repeated_words(hashes).alias("n_repeat_words"),
        F.size(F.filter(hashes, lambda h, i: h == F.get(hashes, i - 1))).alias("n_doubled")))
    return (docs.withColumn("_counts", counts)
            .withColumns({"word_chars": without(" \t\n\x0b\f\r").cast("long"), "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
                          "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                          "n_capitals": capitals.cast("long")})
            .withColumns({"n_words": F.col("_counts.n_words").cast("long"), "n_repeat_words": F.col("_counts.n_repeat_words").cast("long"),
                          "n_doubled": F.col("_counts.n_doubled").cast("long")})
            .drop("_counts"))


def _vector(rows: DataFrame) -> DataFrame:
    """Adds the transformed statistics: logarithms of ratios that stay finite at nought."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return rows.withColumns({"word_length": F.log(chars / words), "symbols": F.log(F.col("n_symbols") / words + 0.05),
                             "capitals": F.log(F.col("n_capitals") / chars + 0.02), "doubled": F.log(F.col("n_doubled") / words + 0.02)})


def _sums(prefix: str = "") -> list[Column]:
    """Count, sums and sums of products, which add up from groups to their parents."""
    pairs = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]
    return [F.count("*").cast("double").alias("n"), *(F.sum(c).alias(f"s{i}") for i, c in enumerate(VECTOR)),
            *(F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"s{i}_{j}") for i, j in pairs)]


def _estimates(core: DataFrame) -> DataFrame:
    """Mean (m0..), inverse Cholesky factor (w0_0..) and log determinant of each language, source and start, leaning on its parents."""
    d = len(VECTOR)
    names = ["n", *(f"s{i}" for i in range(d)), *(f"s{i}_{j}" for i in range(d) for j in range(i + 1))]
    groups = core.groupBy(*GROUP, "start").agg(*_sums()).withColumn("rows", F.col("n"))
    langs = groups.groupBy("group_lang", "start").agg(*(F.sum(c).alias("l_" + c) for c in names))
    whole = langs.groupBy("start").agg(*(F.sum("l_" + c).alias("a_" + c) for c in names))  # one row a start
    rows = groups.join(langs, ["group_lang", "start"]).join(F.broadcast(whole), "start")
    lean = lambda own, up, up_n: own + up * (LEAN / up_n)
    rows = rows.withColumns({"l_" + c: lean(F.col("l_" + c), F.col("a_" + c), F.col("a_n")) for c in names})
    rows = rows.select(*GROUP, "start", "rows", *(lean(F.col(c), F.col("l_" + c), F.col("l_n")).alias(c) for c in names))
    rows = rows.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(d)})
    cells = {}
    for i in range(d):
        for j in range(i + 1):
            cells[f"a{i}_{j}"] = F.col(f"s{i}_{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}") + (FLOOR[i] ** 2 if i == j else 0.0)
    rows = rows.withColumns(cells)
    cell = lambda name, i, j: F.col(f"{name}{i}_{j}")
    for i in range(d):  # Cholesky factor of the covariance, then its inverse, a row at a time
        for j in range(i + 1):
            rest = cell("a", i, j) - sum((cell("f", i, k) * cell("f", j, k) for k in range(j)), F.lit(0.0))
            rows = rows.withColumn(f"f{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / cell("f", j, j))
    for i in range(d):
        for j in range(i + 1):
            rest = F.lit(1.0 if i == j else 0.0) - sum((cell("f", i, k) * cell("w", k, j) for k in range(j, i)), F.lit(0.0))
            rows = rows.withColumn(f"w{i}_{j}", rest / cell("f", i, i))
    keep = [*(f"m{i}" for i in range(d)), *(f"w{i}_{j}" for i in range(d) for j in range(i + 1))]
    return rows.select(*GROUP, "start", "rows", (2 * sum(F.log(cell("f", i, i)) for i in range(d))).alias("log_det"), *keep)


def _join_groups(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Adds the numbers of each row's language and source (and start). No task gets all rows of a frequent group."""
    keys = [c for c in (*GROUP, "start") if c in rows.columns and c in groups.columns]
    if groups.count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), keys, how)
    parts = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", F.pmod(F.xxhash64(*VECTOR), F.lit(PARTS)).cast("int")).join(parts, [*keys, "part"], how).drop("part")


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    d = len(VECTOR)
    own = [c for c in rows.columns if c != "distance"]
    parts = [sum((F.col(f"w{i}_{j}") * (F.col(VECTOR[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)) for i in range(d)]
    return (_join_groups(rows.select(*own), estimates, "left")
            .select(*own, F.coalesce(sum((p * p for p in parts), F.lit(0.0)), F.lit(0.0)).alias("distance")))


def covariance_estimates(sound: DataFrame) -> DataFrame:
    """Mean and inverse Cholesky factor of each language and source, from the CORE of its rows with the least determinant found.

    One search starts from the rows nearest to the medians in units of FLOOR, the
    other in units of the group's own quartiles. No rows give no estimates.
    """
    sound = sound.select(*GROUP, *VECTOR)
    middle = sound.groupBy(*GROUP).agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias("mid_" + c) for c in VECTOR)).checkpoint()
    off = {c: F.col(c) - F.col("mid_" + c)[1] for c in VECTOR}
    wide = {c: F.greatest(F.col("mid_" + c)[2] - F.col("mid_" + c)[0], F.lit(f)) for c, f in zip(VECTOR, FLOOR)}
    guesses = [sum((F.pow(off[c] / f, 2) for c, f in zip(VECTOR, FLOOR)), F.lit(0.0)), sum((F.pow(off[c] / wide[c], 2) for c in VECTOR), F.lit(0.0))]
    measured = _join_groups(sound, middle).select(*sound.columns, F.posexplode(F.array(*guesses)).alias("start", "distance"))
    sound = sound.withColumn("start", F.explode(F.array(*(F.lit(k) for k in range(len(guesses))))))
    least = float("inf")
    while True:  # each step keeps the nearest rows and estimates anew, which never widens the covariance
        nearest = measured.groupBy(*GROUP, "start").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")).checkpoint()
        estimates = _estimates(_join_groups(measured, nearest).where("distance <= limit")).checkpoint()
        now = estimates.agg(F.sum(F.col("rows") * F.col("log_det")) / F.sum("rows")).first()[0]
        if now is None or now > least - LEAST_FALL:
            break
        least, measured = now, _distances(sound, estimates)
    numbers = [c for c in estimates.columns if c not in (*GROUP, "rows", "log_det", "start")]
    return estimates.groupBy(*GROUP).agg(F.min(F.struct("log_det", "start", *numbers)).alias("best")).select(*GROUP, *(f"best.{c}" for c in numbers)).checkpoint()


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                  source_column: str = "source") -> DataFrame:
    """Id, counts, `base_failed`, `distance` and `kept`, one row per row of `docs`.

    A document fails the base rules with fewer than LEAST_WORDS words, or with
    more than MOST_REPEATED percent of them in repeated windows. The others are
    kept unless their squared distance from their language and source exceeds
    FAR. A null text is empty and fails; null languages and sources form groups
    of their own.
    """
    shared_dir(docs.sparkSession)
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(F.col(language_column), F.lit("")).alias("group_lang"),
                        F.coalesce(F.col(source_column), F.lit("")).alias("group_source"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = _vector(text_counts(named).drop("text")).withColumn("base_failed", failed).checkpoint()
    estimates = covariance_estimates(rows.where("NOT base_failed"))
    return (_distances(rows, estimates).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= FAR))
            .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "distance"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are sound: enough words, little repetition, and nothing unusual for their language and source."""
    return judge_quality(read_table(spark, data_dir, "documents"))
