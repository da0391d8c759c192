"""Personal data: pattern spans, and terms whose company gives protected people away.

Emails, IP addresses, card numbers and phone numbers are found by pattern and
checked (card numbers by their check digit). They are the protected entities. A
term in the same text can reveal an entity even when the entity itself is masked,
like the name of an address's owner. How strongly it does so is measured over the
corpus, by the information that is still missing once the term is known: the
negative logarithm of the share of the term's texts that hold the entity. At 0 bits
the term occurs only with the entity. Terms that leave at most `OPEN_BITS` are marked
wherever they stand in a text with that entity. Entities and terms that occur once
are judged too. Texts without the term don't change its verdict, however many
there are.

Texts without an entity never change. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.session import shared_dir
from tickstats.sources.tables import read_table

_LOCAL = r"A-Za-z0-9._%+\-"
#: Repetitions are possessive and runs are entered only at their start, so no text takes quadratic time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20\-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9\-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Texts without the entity that a term's share is smoothed by, and the bits that a revealing term leaves open at most.
LEAN = 0.5
OPEN_BITS = 0.6
BROADCAST_ROWS = 100_000
#: Scripts written without spaces, where a run of letters is a sentence; each of their letters is a term.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]++|[\p{{L}}&&[{_UNSPACED}]]"


def let(value: Column, body) -> Column:
    """`body(value)` with the value computed once, also where the body uses it inside other functions."""
    return F.transform(F.array(value), body)[0]


def _before(values: Column, start: Column, join) -> Column:
    """For each number of an array, `start` joined with those before it. Appending makes it quadratic; see joined_before."""
    empty = F.struct(start.cast("int").alias("at"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(values, empty, lambda acc, v: F.struct(join(acc["at"], v).cast("int").alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out")),
                       lambda acc: acc["out"])


def joined_before(values: Column, join=lambda a, b: a + b, block: int = 256) -> Column:
    """For each number of an array the sum (or another `join` that starts at 0) of those before it, in blocks, so long arrays stay cheap."""
    def by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, v: join(n, v).cast("int")))
        return F.flatten(F.zip_with(blocks, _before(totals, F.lit(0), join), lambda b, start: _before(b, start, join)))
    return let(_blocks(values, block), by_block)


def _blocks(values: Column, size: int) -> Column:
    """The array cut into arrays of at most `size` entries."""
    last = F.greatest(F.lit(0), F.floor((F.size(values) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * size + 1, F.lit(size)))


def pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    """Array of (start, kind, end, value) of all matches, leftmost first; code points, end exclusive."""
    def placed(found: Column) -> Column:
        lengths = F.zip_with(F.transform(found["between"], lambda p: F.length(p)), F.transform(found["matches"], lambda m: F.length(m)),
                             lambda a, b: F.struct(a.alias("gap"), F.coalesce(b, F.lit(0)).alias("size")))
        return let(lengths, lambda ls: let(joined_before(F.transform(ls, lambda x: x["gap"] + x["size"])), lambda before: F.transform(
            found["matches"], lambda m, i: F.struct((before[i] + ls[i]["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                    (before[i] + ls[i]["gap"] + ls[i]["size"]).alias("end"), m.alias("value")))))
    found = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    return F.when(text.rlike(pattern), let(found, placed)).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        def check(ds: Column) -> Column:
            return F.aggregate(F.sequence(F.lit(1), F.length(ds)), F.lit(0), lambda n, i: n + let(
                ds.substr(F.length(ds) - i + 1, F.lit(1)).cast("int") * (F.lit(2) - i % 2), lambda d: F.when(d > 9, d - 9).otherwise(d))) % 10 == 0
        return F.when(F.length(digits).between(12, 19), let(digits, check)).otherwise(False)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Valid pattern spans of a text, ordered by start and then by kind."""
    valid = lambda kind: lambda span: _valid(kind, span["value"])
    return F.array_sort(F.concat(*(F.filter(pattern_spans(text, kind, pattern), valid(kind)) for kind, pattern in PATTERNS.items())))


def _stretches(spans: Column) -> Column:
    """Array of (start, end, kind, from): overlapping spans as one stretch of the first one's kind; `from` is where the one before ends."""
    def joined(ss: Column, reach: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(ss) - 1), lambda i: ss[i]["start"] >= reach[i])
        def ends(at: Column) -> Column:
            return F.transform(at, lambda i, k: F.struct(
                ss[i]["start"].alias("start"), F.coalesce(F.get(reach, F.get(at, k + 1)), F.greatest(F.element_at(reach, -1), F.element_at(ss, -1)["end"])).alias("end"),
                ss[i]["kind"].alias("kind"), reach[i].alias("from")))
        return let(first, ends)
    return let(spans, lambda ss: let(joined_before(F.transform(ss, lambda s: s["end"]), F.greatest), lambda reach: joined(ss, reach)))


def _replaced(text: Column, spans: Column, by, block: int = 256) -> Column:
    """The text with every span replaced by `by(span)`; overlapping spans are one stretch, of the first one's kind.

    Finding a place in a text means counting its characters from the start, so the
    text is first cut into parts of `block` stretches.
    """
    def part(ms: Column) -> Column:
        start = ms[0]["from"]
        own = text.substr(start + 1, F.element_at(ms, -1)["end"] - start)
        return let(own, lambda t: F.array_join(F.transform(ms, lambda m: F.concat(t.substr(m["from"] - start + 1, m["start"] - m["from"]), by(m))), ""))
    def rebuilt(ms: Column) -> Column:
        return F.concat(F.array_join(F.transform(_blocks(ms, block), part), ""), text.substr(F.element_at(ms, -1)["end"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, let(_stretches(spans), rebuilt)).otherwise(text)


def _uncertainty(together: Column, texts_with_term: Column) -> Column:
    """Bits by which a term leaves an entity open; it falls as `together` grows."""
    return -F.log2(together / (texts_with_term + LEAN))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """`text_key` and `named`, the spans of terms that reveal an entity of the same text; for columns text and text_key.

    Equal texts count once. Entities that occur in the same texts have the same
    company, so one stands for all, and a list of addresses costs no more than one.
    """
    copies = docs.groupBy("text_key").agg(F.count("*").alias("copies")).checkpoint()
    held = (docs.withColumn("spans", base_spans(F.col("text"))).where(F.size("spans") > 0).dropDuplicates(["text_key"])
            .select("text_key", F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))).alias("entities"),
                    pattern_spans(_replaced(F.col("text"), F.col("spans"), lambda s: F.repeat(F.lit(" "), s["end"] - s["start"])), "term", WORD).alias("words"))
            .checkpoint())
    entities = held.select("text_key", F.explode(F.array_distinct("entities")).alias("entity"))
    company = entities.groupBy("entity").agg(F.count("*").alias("texts_with_entity"), F.bit_xor("text_key").alias("company"))
    company = entities.join(_small(company.checkpoint()), "entity").select("text_key", "company", "texts_with_entity").distinct()

    key = lambda word: F.xxhash64(F.lower(word))
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), key))
    spread = (docs.join(_small(copies.where("copies > 1")), "text_key", "left").select(F.explode(words).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
              .groupBy("term").agg(F.round(F.sum("part")).alias("texts_with_term")))
    near = held.select("text_key", F.explode(F.array_distinct(F.transform("words", lambda s: key(s["value"])))).alias("term"))
    most = F.least("texts_with_term", "texts_with_entity")  # a pair is never together more often, so what fails with this is settled
    reveals = lambda together: _uncertainty(together, F.col("texts_with_term")) <= OPEN_BITS
    pairs = near.join(spread, "term").join(company, "text_key").where(reveals(most)).checkpoint()
    revealing = (pairs.groupBy("company", "texts_with_entity", "term", "texts_with_term").agg(F.count("*").alias("together"))
                 .where(reveals(F.col("together"))))
    found = pairs.join(revealing, ["company", "texts_with_entity", "term"], "left_semi").select("text_key", "term").distinct()
    places = held.select("text_key", F.explode("words").alias("span")).withColumn("term", key(F.col("span.value")))
    return places.join(found, ["text_key", "term"]).groupBy("text_key").agg(F.collect_list("span").alias("named"))


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it is small enough for every executor."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """Adds (or replaces) an array of spans: start, kind (its place in KINDS), end and value, ordered by start and kind.

    A null or empty text has no spans. Spans of different kinds may overlap.
    """
    shared_dir(docs.sparkSession)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != spans_column]
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = revealing_terms(docs.select(text.alias("text"), F.xxhash64(text).alias("text_key"))).withColumnsRenamed({"text_key": "_key", "named": "_named"})
    rows = docs.select(*rest, base_spans(text).alias("_base"), F.xxhash64(text).alias("_key")).join(_small(named.checkpoint()), "_key", "left")
    spans = F.when(F.col("_named").isNull(), F.col("_base")).otherwise(F.array_sort(F.concat("_base", "_named")))
    return rows.select(*rest, spans.alias(spans_column))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, like `[EMAIL]`; of overlapping spans the first names the whole stretch."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    return _replaced(text, spans, lambda s: names[s["kind"]])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold personal data: counts by kind and the spans, a row for each document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias("n_" + kind)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
