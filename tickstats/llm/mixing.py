"""Mixing sources to target weights, by fixed-length blocks of words.

1. Each source's documents are packed end to end, in a seeded order, and cut
   into blocks of BLOCK words.
2. Targets share out the total by weight. No source is taken more than CAP times
   its size; what that leaves over goes to the others by weight.
3. The output consists of shards of equal size. For each shard a multinomial draw
   says how many blocks come from each source. The whole part of a source's
   expected count is certain and only the fractions are drawn, so totals stay
   close to the targets.
4. A source's slots are numbered through all shards. Slot numbers run through
   pseudorandom permutations of the source's block numbers, a new one for every
   pass, so no block is taken again before all others have been. A permutation
   works on the cells of a grid with as many cells as blocks, or a few more; the
   slots of the cells left over stay empty.
5. Slots and blocks are joined by source and block number, by a shuffle at every
   size. Slots are made from a few rows, by which Spark would take them for a small
   table and broadcast them through the driver, however many they are.

All draws are hashes of the seed, so a rerun gives the same mix. Packing needs
running sums over a source; they are taken per bucket of documents and then
within buckets, so a source with a third of all rows is spread over many tasks. Slots are
numbered in the same way, by runs of shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.session import shared_dir
from tickstats.sources.tables import read_table

WEIGHTS = (5, 2, 1)
CAP = 3
BLOCK, SHARD_SLOTS, BUCKETS = 64, 4096, 1024
RUN_SHARDS = 32
WORD = r"[^\x20\x09-\x0D]++"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """Per source: `source`, `source_size`, `target`.

    Sources sort by code point, null last, and take the weights in turn.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # a row for each source
    sources = sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)].cast("double"))
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # with all sources before this one at their cap, the others get this much for each unit of weight
    level = (total - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    open_ = sources.withColumn("level", level).where(F.col("level") * F.col("weight") <= cap * F.col("source_size"))
    common = open_.agg(F.max("level")).first()[0] if total else 0.0  # capping too many leaves less for the others
    limit = cap * F.col("source_size").cast("double")
    target = limit if common is None else F.least(limit, F.lit(float(common)) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def pack(sizes: DataFrame, seed: int) -> DataFrame:
    """Adds `start`: the document's first word in its source's packed words."""
    keyed = sizes.withColumn("order", F.xxhash64(F.lit(seed), "id")).withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    earlier = Window.unboundedPreceding, -1
    buckets = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    offset = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(*earlier)), F.lit(0))
    offsets = buckets.select(F.col("source").alias("of"), F.col("bucket").alias("in"), offset.alias("offset"))
    own = Window.partitionBy("source", "bucket").orderBy("order", "id", "row").rowsBetween(*earlier)
    return (keyed.withColumn("within", F.coalesce(F.sum("size").over(own), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
            .select(*sizes.columns, (F.col("offset") + F.col("within")).alias("start")))


def grid_sides(blocks: Column) -> tuple[Column, Column]:
    """Rows and columns of the smallest near-square grid with a cell for each block."""
    wide = F.greatest(F.lit(1), F.ceil(F.sqrt(blocks.cast("double")))).cast("long")
    return F.call_function("div", blocks + wide - 1, wide), wide


def permuted(number: Column, rows: Column, columns: Column, *key: Column | str) -> Column:
    """A pseudorandom permutation of the cells 0 to rows * columns - 1, another one for every key.

    Each step turns a row by a hash of its number, or a column likewise, and can be
    undone. No number grows beyond the grid, so any number of blocks will do.
    """
    def step(cell: Column, k: Column) -> Column:
        row = F.pmod(cell["row"] + F.pmod(F.xxhash64(F.lit(0), *key, k, cell["column"]), rows), rows)
        column = F.pmod(cell["column"] + F.pmod(F.xxhash64(F.lit(1), *key, k, row), columns), columns)
        return F.struct(row.alias("row"), column.alias("column"))
    start = F.struct(F.call_function("div", number, columns).alias("row"), F.pmod(number, columns).alias("column"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(3)), start, step, lambda cell: cell["row"] * columns + cell["column"])


def draw_slots(targets: DataFrame, seed: int, block: int = BLOCK, cap: int = CAP) -> DataFrame:
    """The mix as slots: `shard`, `source`, `slot` (numbered within the source), `pass` and `block`."""
    rows, columns = grid_sides(F.ceil(F.col("source_size") / block))
    sources = (targets.where("source_size > 0").withColumns({"rows": rows, "columns": columns}).withColumn("cells", F.col("rows") * F.col("columns"))
               .withColumn("slots", F.col("target") * F.col("cells") / F.col("source_size")))
    wanted = sources.agg(F.sum("slots")).first()[0] or 0.0
    shards = max(1, -int(-wanted // SHARD_SLOTS))
    share = F.col("slots") / shards
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    parts = sources.withColumn("sure", F.floor(share)).withColumn("rest", share - F.floor(share))
    parts = parts.withColumn("upper", F.sum("rest").over(by_source)).withColumn("lower", F.col("upper") - F.col("rest")).checkpoint()
    left = parts.agg(F.sum("rest")).first()[0] or 0.0
    runs = parts.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit((shards - 1) // RUN_SHARDS)))).repartition("source", "run")
    dealt = runs.withColumn("shard", F.explode(F.sequence(F.col("run") * RUN_SHARDS, F.least(F.lit(shards), (F.col("run") + 1) * RUN_SHARDS) - 1)))
    even = lambda *key: (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 40)) + 0.5) / (1 << 40)
    # every shard draws as many fractional slots as are left over, the last one rounded at random
    draws = F.floor(F.lit(left) + even(F.lit("draws"), "shard")).cast("int")
    drawn = F.size(F.filter(F.sequence(F.lit(0), draws), lambda d: (d > 0) & (even(F.lit("draw"), "shard", d) * left).between(
        F.col("lower"), F.col("upper"))))
    counts = dealt.withColumn("count", F.col("sure") + drawn)

    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("source", "run").agg(F.sum("count").alias("in_run"))
               .select(F.col("source").alias("of"), F.col("run").alias("in"), F.coalesce(F.sum("in_run").over(earlier), F.lit(0)).alias("offset")))
    last = F.col("offset") + F.sum("count").over(Window.partitionBy("source", "run").orderBy("shard"))
    slots = (counts.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("in"))).withColumn("last", last).where("count > 0")
             .withColumn("slot", F.explode(F.sequence(F.col("last") - F.col("count"), F.col("last") - 1)))
             .where(F.col("slot") < cap * F.col("cells")).withColumn("pass", F.floor(F.col("slot") / F.col("cells"))))
    return slots.select("shard", "source", "slot", "pass", permuted(F.col("slot") % F.col("cells"), F.col("rows"), F.col("columns"), F.lit(seed), "source", "pass").alias("block"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = WEIGHTS, cap: int = CAP, block: int = BLOCK, seed: int = 17) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sizes and places, the sources' targets, and the mix.

    The first table has a row for each row of `docs` (`row`, `id`, `source`,
    `size`, `start`). The mix has a row for each part of a document in a slot:
    `shard`, `slot`, `pass`, `row`, and the words `first` to `last` (exclusive) of
    that document. A null text has no words and is never taken.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, cap).checkpoint()
    packed = pack(sizes, seed).checkpoint()
    parts = (packed.where("size > 0").withColumn("number", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))))
        .select(F.col("source").alias("of"), F.col("number"), "row", F.greatest(F.lit(0), F.col("number") * block - F.col("start")).alias("first"),
                F.least("size", (F.col("number") + 1) * block - F.col("start")).alias("last")))
    mix = draw_slots(targets, seed, block, cap).join(parts.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    return packed, targets, mix.select("shard", "slot", "pass", "row", "first", "last")


def mixed_words(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, beside its source's size and target."""
    packed, targets, mix = mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    named = targets.withColumnRenamed("source", "of")
    return (packed.join(taken, "row", "left").join(named, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of `docs` (doc_id, text, source and others; n_chars is kept true).

    Each pass over a source gives a document at most one row, with the words that
    the pass takes of it, in their order and with the white space between them.
    """
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text", "source", F.xxhash64("doc_id", "text").alias("key"))
    packed, _, mix = mix_sources(whole, id_column="key")
    ranges = (mix.groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
              .join(packed.select("row", F.col("id").alias("key")), "row").drop("row"))
    joined = whole.dropDuplicates(["key"]).join(ranges, "key")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*+" + WORD), F.lit(0))
    own = F.transform(F.array(words), lambda ws: F.array_join(F.flatten(F.transform(
        F.col("ranges"), lambda r: F.slice(ws, (r["first"] + 1).cast("int"), (r["last"] - r["first"]).cast("int")))), ""))[0]
    text = joined.select("doc", F.regexp_replace(own, r"\A[\x20\x09-\x0D]++", "").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return text.select(*(new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a training mix by source weights uses each document."""
    return mixed_words(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
