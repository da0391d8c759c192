"""Removal of passages that stand anywhere else in the corpus, exact to the byte.

Every position of a text starts a suffix. A passage of `length` bytes is repeated
if two suffixes agree that far. So suffixes are sorted through `length` bytes only,
by passes from coarse digits to fine ones, and a group that still has two members
at the end is a repeated passage:

1. Neighbouring suffixes travel together as a run. The digit of a run is what its
   first `length` bytes have in common. Where runs are cut depends on the text
   alone: a suffix belongs to the least hash among the short byte strings of its
   passage, so equal passages lie in equal places of their runs. A run whose digit
   occurs once is done. If all bytes that a run spans occur again, it is repeated.
2. What is left, mostly the ends of repeated passages, is cut into short runs and
   sorted in the same way.
3. Short runs that are still undecided are sorted as single suffixes, by the few
   bytes before and after their common digit.

The first pass makes about one row for 100 bytes, the others a few for each end of a
repeated passage. All groups are counted, never collected, so a passage that a third
of the documents share is no burden. Matches never cross documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tickstats.llm.word_hashes import mix, range_hashes, text_slices
from tickstats.session import new_run_dir
from tickstats.sources.tables import read_table

LENGTH = 400
SHORT_RUN = 13
_U64 = np.uint64


def _least_of_each_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values, from running minima inside blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _long_run(length: int) -> tuple[int, int]:
    """Bytes of the strings that runs are cut by, and suffixes in a run at most."""
    gram = max(1, length * 4 // 25)
    return gram, -(-(length - gram + 1) // 2)


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of all suffixes of a slice that are long enough: text, first suffix, number of suffixes, where the digit starts, digit, and all bytes."""
    gram, most = _long_run(length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, _U64),) * 2
    hashes, place = range_hashes(data), np.arange(len(data) - gram + 1)
    # the place breaks ties towards the left
    least = _least_of_each_window((hashes(place, place + gram) & _U64(0xFFFFFFFF00000000)) | place.astype(_U64), length - gram + 1)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.flatnonzero(owner[:len(least)] == owner[length - 1:])
    anchor = (least[start] & _U64(0xFFFFFFFF)).astype(np.int64)
    digit = anchor - (anchor - start) // most * most
    cut = np.ones(len(start), bool)
    cut[1:] = (digit[1:] != digit[:-1]) | (anchor[1:] != anchor[:-1]) | (owner[start[1:]] != owner[start[:-1]])
    first = np.flatnonzero(cut)
    size = np.diff(np.append(first, len(start)))
    start, digit = start[first], digit[first]
    return owner[start], start, size, digit, hashes(digit, digit - most + 1 + length), hashes(start, start + size - 1 + length)


def _joined(start: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping spans, ordered by start, as one."""
    if not len(start):
        return start, end, text
    first = np.flatnonzero(np.append(True, start[1:] >= end[:-1]))
    return start[first], end[np.append(first[1:], len(end)) - 1], text[first]


def _long_runs(length: int, schema: list[str]):
    """A row for each different run of a text; what a text repeats within itself comes as spans without a digit."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, twin = (batch.column(k).to_numpy() for k in (0, 1))
            for offset, data, bounds in text_slices(batch.column(2)):
                text, start, size, digit, core, whole = _runs(data, bounds, length)
                _, kind, at, times = np.unique(mix(core + mix(whole + text.astype(_U64))), return_index=True, return_inverse=True, return_counts=True)
                again = times[at] > 1
                begin, end, of = _joined(start[again], (start + size - 1 + length)[again], text[again])
                texts, none = np.concatenate([text[kind], of]), pa.nulls(len(of), pa.int64())
                known = lambda found: pa.concat_arrays([pa.array(found[kind].view(np.int64)), none])
                starts = np.concatenate([start[kind], begin]) - bounds[texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[offset + texts]), pa.array(twin[offset + texts]), known(core), known(whole), pa.array(np.concatenate([times, np.zeros(len(of), np.int64)])),
                     pa.array(starts), pa.array(np.concatenate([size[kind] - 1 + length, end - begin]) + starts), pa.array(np.concatenate([digit[kind], begin]) - bounds[texts])], schema)
    return runs


def _short_runs(length: int, schema: list[str]):
    """Cuts the runs at hand into short ones: their digit, and the bytes that they span before and after it."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (text, found) in enumerate(zip(batch.column(2), batch.column(3))):
                raw, rows = text.as_buffer().to_pybytes(), []
                hashes = range_hashes(np.frombuffer(raw, np.uint8))
                for run in found.as_py():
                    start, last = run["start"], run["end"] - length
                    while start <= last:
                        digit = run["digit"] - (run["digit"] - start) // SHORT_RUN * SHORT_RUN
                        stop = min(last, digit)
                        rows.append((start, stop + length, digit, raw[start:digit], raw[digit - SHORT_RUN + 1 + length:stop + length]))
                        start = stop + 1
                start, end, digit, before, after = zip(*rows)
                at, n = np.array(digit), len(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[k].as_py()] * n, pa.int64()), pa.array([batch.column(1)[k].as_py()] * n, pa.int64()),
                     pa.array(hashes(at, at - SHORT_RUN + 1 + length).view(np.int64)), pa.array(before, pa.binary()), pa.array(after, pa.binary()),
                     pa.array(np.ones(n, np.int64)), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(digit, pa.int64())], schema)
    return runs


def _sorted(runs: DataFrame, rest: list[str], store) -> DataFrame:
    """The runs that are repeated as a whole (`repeated`) or may share single suffixes with another run of the same digit (`undecided`).

    One run of several equal ones stands for all among the undecided. Joins go by
    shuffling at every size: what recurs grows with the corpus.
    """
    shared = runs.groupBy("core").agg(F.sum("times").alias("total")).where("total > 1").select("core")
    shared = store(runs.join(shared.hint("merge"), "core"))
    groups = store(shared.groupBy("core", *rest).agg(F.sum("times").alias("total"), F.min("row").alias("first")))
    kinds = groups.groupBy("core").agg((F.count("*") > 1).alias("crowded"))
    return store(shared.join(groups.hint("merge"), ["core", *rest]).join(kinds.hint("merge"), "core").select(
        *runs.columns, (F.col("total") > 1).alias("repeated"), (F.col("crowded") & (F.col("row") == F.col("first"))).alias("undecided")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the spans out of the texts: id, bytes, bytes removed, removed stretches, and what is left."""
    for batch in batches:
        counts, left = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            raw, pieces, at, removed, stretches = text.as_buffer().to_pybytes(), [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if start > at or not stretches:
                    pieces.append(raw[at:start])
                    stretches, removed, at = stretches + 1, removed + end - start, end
                elif end > at:
                    removed, at = removed + end - at, end
            counts.append((len(raw), removed, stretches))
            left.append(b"".join([*pieces, raw[at:]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(left, pa.large_binary()).cast(pa.binary())],
                                         [batch.schema.names[0], "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of `docs`: its id, `n_bytes`, `n_removed`, `n_spans` and `kept`, the bytes that are left.

    Every UTF-8 byte is removed that lies in a string of `length` bytes which also
    starts anywhere else, in the same text or another one; so all copies go. `n_spans`
    counts the stretches removed. A null text is empty. Repeated rows are copies of
    each other. Other columns are ignored; an empty table gives an empty table.
    """
    folder, number = new_run_dir(docs.sparkSession, "repeated-passages"), iter(range(100))

    def store(table: DataFrame) -> DataFrame:
        path = os.path.join(folder, str(next(number)))
        table.write.parquet(path)
        return docs.sparkSession.read.schema(table.schema).parquet(path)

    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    name = [F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), text).alias(c) for seed, c in enumerate(("row", "twin"))]  # two 64-bit names in place of any kind of id
    places = ["times", "start", "end", "digit"]
    columns = lambda *own: StructType([StructField(c, BinaryType() if c in ("before", "after") else LongType()) for c in ("row", "twin", "core", *own, *places)])
    long, short = columns("whole"), columns("before", "after")
    runs = store(docs.select(*name, text.alias("text")).where(F.octet_length("text") >= length).mapInArrow(_long_runs(length, long.names), long))
    found = _sorted(runs.where("core IS NOT NULL"), ["whole"], store)

    undecided = found.where("undecided").groupBy("row", "twin").agg(F.collect_list(F.struct("start", "end", "digit")).alias("runs"))
    texts = docs.select(*name, text.cast("binary").alias("text")).join(undecided.hint("merge"), ["row", "twin"]).select("row", "twin", "text", "runs")
    closer = _sorted(store(texts.mapInArrow(_short_runs(length, short.names), short)), ["before", "after"], store)

    ahead = F.col("start") + F.col("k")
    single = closer.where("undecided").withColumn("k", F.explode(F.sequence(F.lit(0), F.col("end") - F.col("start") - length)))
    single = store(single.select("row", "twin", "core", F.expr("substring(before, int(k) + 1)").alias("before"),
                                 F.expr(f"substring(after, 1, int(start + k - digit + {SHORT_RUN - 1}))").alias("after"), ahead.alias("start"), (ahead + length).alias("end")))
    suffix = ["core", "before", "after"]
    again = single.join(single.groupBy(*suffix).count().where("count > 1").select(*suffix).hint("merge"), suffix, "left_semi")

    spans = [t.select("row", "twin", F.struct("start", "end").alias("span")) for t in (runs.where("core IS NULL"), found.where("repeated"), closer.where("repeated"), again)]
    spans = spans[0].union(spans[1]).union(spans[2]).union(spans[3]).groupBy("row", "twin").agg(F.collect_list("span").alias("spans"))
    rows = docs.select(F.col(f"`{id_column}`"), *name, text.cast("binary").alias("text")).join(spans, ["row", "twin"], "left").select(f"`{id_column}`", "text", "spans")
    counts = [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return rows.mapInArrow(_cut, StructType([rows.schema.fields[0], *counts, StructField("kept", BinaryType())]))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands elsewhere in the corpus too, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
