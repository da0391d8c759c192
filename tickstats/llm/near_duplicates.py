"""Near-duplicate documents by circulant MinHash, with every link confirmed on the full shingle sets.

How it works:

1. Each text becomes the set of its distinct word shingles. Equal sets form
   one class at once, so copies cost one row from here on.
2. Two permutations of a fixed universe give the signature. The first places
   each shingle; the second, shifted by k places, gives coordinate k. All
   coordinates of a shingle are then one contiguous run of one table.
3. Bands of coordinates put similar sets into common buckets. Buckets with the
   same members are searched once, and large ones in pairs of bounded blocks.
4. Inside a bucket the signature only orders and preselects pairs. A first
   search returns a spanning forest and a second the best partners outside a
   class's component; both are confirmed on the full sets. The last search
   fetches the sets of all classes that could still link two components and
   compares them in place, returning only links. So a group of thousands of
   copies never yields all its pairs, and yet no link between components is
   left out.

Two sets at the threshold of 0.8 meet in at least one of 32 bands of four
coordinates with probability 1 - 5e-8. Their estimated similarity lies within
`SLACK` of the true one in all but about one of 30,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.components import connected_components
from tickstats.llm.word_hashes import mix, shingle_hashes, text_slices, word_hashes
from tickstats.session import shared_dir
from tickstats.sources.tables import read_table

UNIVERSE_BITS = 20
COORDINATES = 256
BANDS, ROWS_PER_BAND = 32, 4
SLACK = 0.1
BLOCK = 2000
BROADCAST_ROWS, BROADCAST_SHINGLES = 1_000_000, 2_000_000

_TABLES: dict[int, np.ndarray] = {}


def _shifted_permutation() -> np.ndarray:
    """Row i holds the second permutation at places i, i+1, ...: all coordinates of a shingle placed at i."""
    if 0 not in _TABLES:
        order = np.random.Generator(np.random.PCG64(20231)).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
        _TABLES[0] = np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:COORDINATES]]), COORDINATES)
    return _TABLES[0]


def circulant_signature(shingles: np.ndarray) -> np.ndarray:
    """COORDINATES minima over the set; equal sets get equal signatures.

    Shingle hashes are already mixed over 64 bits, so their top bits are the
    places that the first permutation gives them.
    """
    table = _shifted_permutation()
    places = (shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    least = table[places[:1024]].min(0)
    for k in range(1024, len(places), 1024):
        np.minimum(least, table[places[k:k + 1024]].min(0), out=least)
    return least


def _band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature[:BANDS * ROWS_PER_BAND].reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys


def _profiles(size: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                words, at = word_hashes(data, bounds)
                counts, nodes, bands, sketches = [], [], [], []
                for i in range(len(bounds) - 1):
                    found = np.unique(shingle_hashes(words[at[i]:at[i + 1]], size))
                    counts.append(len(found))
                    if not len(found):
                        nodes.append(None), bands.append(None), sketches.append(None)
                        continue
                    signature = circulant_signature(found)
                    nodes.append(int(mix(np.array([len(found)], np.uint64) + mix(found * np.uint64(3)).sum())[0].view(np.int64)))
                    bands.append(_band_keys(signature).view(np.int64))
                    sketches.append(signature.astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    ["id", "n_shingles", "node", "bands", "sketch"])
    return profile


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                words, at = word_hashes(data, bounds)
                found = [np.unique(shingle_hashes(words[at[i]:at[i + 1]], size)).view(np.int64) for i in range(len(bounds) - 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), pa.array(found, pa.list_(pa.int64()))],
                                                 ["node", "shingles"])
    return sets


def _buckets(nodes: DataFrame) -> DataFrame:
    """Members of every distinct bucket of two or more, dealt into groups of at most two blocks."""
    rows = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    whole = rows.groupBy("bucket").agg(F.min("band").alias("band"), F.count("*").alias("members"),
                                       F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same")).where("members > 1")
    distinct = whole.groupBy("members", "same").agg(F.min(F.struct("band", "bucket")).alias("kept")).select("members", "kept.*")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")
    return (rows.join(distinct.drop("band").withColumn("blocks", blocks), "bucket").withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("bucket", "band", "node", "block", F.least("block", "other").alias("lower"),
                    F.greatest("block", "other").alias("upper")))


def _sketches(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(group), COORDINATES)


def _apart(group: pa.Table) -> np.ndarray:
    """Whether a pair may be searched in this group: by row, the block it has to differ from, or -1 in a single block."""
    across = group["upper"][0].as_py() != group["lower"][0].as_py()
    return group["block"].to_numpy() if across else np.arange(len(group))


def _forest(cutoff: float):
    """Pairs that span every part of a group connected by estimated similarities of at least the cutoff."""
    def search(group: pa.Table) -> pa.Table:
        node, sketch, block = group["node"].to_numpy(), _sketches(group), _apart(group)
        a, b, found = [], [], np.zeros(len(group), bool)
        for start in range(len(node)):
            queue = [] if found[start] else [start]
            found[start] = True
            while queue:
                i = queue.pop()
                new = np.flatnonzero(((sketch == sketch[i]).mean(1) >= cutoff) & (block != block[i]) & ~found)
                found[new] = True
                queue.extend(new)
                a.extend([node[i]] * len(new))
                b.extend(node[new])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return search


def _outside(group: pa.Table, cutoff: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row outside the group's largest component: the rows of other components at or above the cutoff, and how alike."""
    root = group["root"].to_numpy()
    names, counts = np.unique(root, return_counts=True)
    if len(names) > 1:
        sketch, block = _sketches(group), _apart(group)
        for i in np.flatnonzero(root != names[counts.argmax()]):
            alike = (sketch == sketch[i]).mean(1)
            new = np.flatnonzero((alike >= cutoff) & (root != root[i]) & (block != block[i]))
            yield i, new, alike[new]


def _best(cutoff: float):
    """The two likeliest partners outside its component of each row outside the largest one."""
    def search(group: pa.Table) -> pa.Table:
        node, pairs = group["node"].to_numpy(), []
        for i, new, alike in _outside(group, cutoff):
            pairs.extend((node[i], node[k]) for k in new[np.argsort(-alike, kind="stable")[:2]])
        return pa.table({"a": pa.array([x for x, _ in pairs], pa.int64()), "b": pa.array([y for _, y in pairs], pa.int64())})
    return search


def _undecided(cutoff: float):
    """The rows of a group that could still link two components."""
    def search(group: pa.Table) -> pa.Table:
        rows: set[int] = set()
        for i, new, _ in _outside(group, cutoff):
            if len(new):
                rows.update((int(i), *new.tolist()))
        return group.select(["bucket", "band", "node", "block", "lower", "upper"]).take(pa.array(sorted(rows), pa.int64()))
    return search


def _links(cutoff: float, percent: int):
    """One confirmed link from each row to each other component, if there is any, by comparing all the full sets in question.

    A pair is compared only in its first common band.
    """
    def search(group: pa.Table) -> pa.Table:
        node, root, band = group["node"].to_numpy(), group["root"].to_numpy(), group["band"][0].as_py()
        sets = [np.asarray(x, np.int64) for x in group["shingles"].to_numpy()]
        bands, pairs = np.stack([np.asarray(x, np.int64) for x in group["bands"].to_numpy()]), []
        for i, new, alike in _outside(group, cutoff):
            linked = set()
            for k in new[np.argsort(-alike, kind="stable")]:
                if root[k] not in linked and (bands[k] == bands[i]).argmax() == band:
                    common = len(np.intersect1d(sets[i], sets[k], assume_unique=True))
                    if 100 * common >= percent * (len(sets[i]) + len(sets[k]) - common):
                        linked.add(root[k])
                        pairs.append((node[i], node[k]))
        return pa.table({"a": pa.array([x for x, _ in pairs], pa.int64()), "b": pa.array([y for _, y in pairs], pa.int64())})
    return search


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """One row per row of `docs`: id, `n_shingles`, `component_id`, `kept`.

    Two documents are linked if the Jaccard similarity of their sets of
    `shingle`-word shingles is at least `threshold`. `component_id` is the
    least id reachable over links, and `kept` marks the document that bears
    it. A text of fewer words is one shingle; a null or wordless text has no
    shingles and stands alone. Repeated rows share a component. A null id
    never names a component that has another id. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    percent = round(100 * threshold)
    profiles = docs.mapInArrow(_profiles(shingle), "id long, n_shingles long, node long, bands array<long>, sketch binary").checkpoint()
    nodes = profiles.where("node IS NOT NULL").select("node", "bands", "sketch").dropDuplicates(["node"])
    groups = _buckets(nodes).checkpoint()
    near = groups.select("node").distinct().checkpoint()
    members = near.join(nodes, "node").checkpoint()
    sample = profiles.join(near, "node").groupBy("node").agg(F.min("id").alias("id"))
    if near.count() <= BROADCAST_ROWS:
        sample = F.broadcast(sample)
    sets = (docs.join(sample, "id").select("node", "text").mapInArrow(_sets(shingle), "node long, shingles array<long>")
            .dropDuplicates(["node"]).checkpoint())

    few = (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES
    if few:  # 16 MB at most; beyond that the sets are joined by shuffling
        sets = F.broadcast(sets)

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                .join(left, "a").join(right, "b")
                .select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("both"))
                .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b"))

    def grouped(rows: DataFrame, roots: DataFrame):
        return (rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).groupBy("bucket", "lower", "upper"))

    pairs, low = "a long, b long", threshold - SLACK
    sketched = groups.join(members.drop("bands"), "node")
    links = confirmed(sketched.groupBy("bucket", "lower", "upper").applyInArrow(_forest(threshold + SLACK / 3), pairs)).checkpoint()
    roots = connected_components(links)
    links = links.unionByName(confirmed(grouped(sketched, roots).applyInArrow(_best(low), pairs))).checkpoint()
    roots = connected_components(links)
    open_rows = grouped(sketched, roots).applyInArrow(_undecided(low), groups.schema)
    last = grouped(open_rows.join(members, "node").join(sets, "node"), roots).applyInArrow(_links(low, percent), pairs)
    roots = connected_components(links.unionByName(last))
    named = profiles.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("component_id"))
    return (named.join(least, "root", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near copies among all documents on two-word shingles, with the document of each group that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=2)
