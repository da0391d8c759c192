"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its words and word pairs, each weighted by
how often it occurs. Every coordinate of the signature samples one term. It
draws two gamma variates and a uniform one for each term, the same for that term
in every text, rounds the weight's logarithm to the term's own random grid, and
takes the term of least value together with its grid point. Two texts agree in a
coordinate with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger.

A fingerprint is the signature's lowest bytes in hexadecimal. `likeness`
corrects for bytes that agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickstats.llm.word_hashes import mix, shingle_hashes, text_slices, word_hashes

SAMPLES = 128
TERM_BITS = 19
#: Terms that bid at once, so that memory stays bounded.
CHUNK = 1024
EMPTY = "0" * (2 * SAMPLES)

_VARIATES: list[np.ndarray] = []


def _variates() -> list[np.ndarray]:
    """Tables of gamma r and of the log of gamma c by place and coordinate, and an odd factor for each coordinate's beta."""
    if not _VARIATES:
        rng, size = np.random.Generator(np.random.PCG64(4177)), (1 << TERM_BITS) + SAMPLES
        tables = rng.gamma(2.0, size=size), np.log(rng.gamma(2.0, size=size))
        _VARIATES.extend(np.lib.stride_tricks.sliding_window_view(x.astype(np.float32), SAMPLES) for x in tables)
        _VARIATES.append(rng.integers(1 << 32, size=SAMPLES, dtype=np.uint32) | np.uint32(1))
    return _VARIATES


def _drawn(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """r, log of c, and uniform beta of each term, a row for each.

    Each comes from bits of its own (the hash's top, middle and low ones), so distinct terms draw distinct samples in texts of any length.
    """
    r, log_c, factors = _variates()
    top, middle = ((terms >> np.uint64(64 - k * TERM_BITS) & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64) for k in (1, 2))
    low = (terms << np.uint64(2 * TERM_BITS - 32)).astype(np.uint32)
    beta = ((low[:, None] * factors) >> np.uint32(8)).astype(np.float32)
    beta *= np.float32(2 ** -24)
    return r[top], log_c[middle], beta


def _value(r: np.ndarray, log_c: np.ndarray, beta: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
    """What a term bids for a coordinate; the least bid wins. It depends on the weight only through the grid point."""
    return log_c - r * (np.floor(log_weight / r + beta) - beta + 1)


def weighted_signature(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The winning bid of every coordinate, for distinct term hashes and their weights.

    A bid is a random number of its term and grid point, so equal bids mean
    the same sample.
    """
    least = np.full(SAMPLES, np.inf, np.float32)
    single, more = terms[weights == 1], weights > 1
    for k in range(0, len(single), CHUNK):
        r, bids, beta = _drawn(single[k:k + CHUNK])
        beta -= 1
        beta *= r
        bids += beta  # the bid at weight one, whose grid point is always the first
        np.minimum(least, bids.min(0), out=least)
    terms, log_weight = terms[more], np.log(weights[more].astype(np.float32))[:, None]
    for k in range(0, len(terms), CHUNK):
        np.minimum(least, _value(*_drawn(terms[k:k + CHUNK]), log_weight[k:k + CHUNK]).min(0), out=least)
    return least


def _fingerprint(words: np.ndarray) -> str:
    if not len(words):
        return EMPTY
    terms = np.concatenate([words, shingle_hashes(words, 2)]) if len(words) > 1 else words
    terms, weights = np.unique(terms, return_counts=True)
    return mix(weighted_signature(terms, weights).view(np.uint32).astype(np.uint64)).astype(np.uint8).tobytes().hex()


def with_fingerprint(docs: DataFrame, text_column: str = "text", fingerprint_column: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of every whole text.

    Equal texts have equal fingerprints, also across runs. A null, empty or
    wordless text has the fingerprint of zeros. An existing column of the new
    name is replaced.
    """
    kept = [c for c in docs.columns if c != fingerprint_column]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    at = kept.index(text_column)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(at)):
                words, ends = word_hashes(data, bounds)
                found = [_fingerprint(words[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(found)) for c in batch.columns), pa.array(found, pa.string())],
                                                 names=[*kept, fingerprint_column])

    return rows.mapInArrow(sign, StructType([*rows.schema.fields, StructField(fingerprint_column, StringType())]))


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated generalised Jaccard similarity of two fingerprints, from 0 to 1; null if either is null."""
    known = left.notna() & right.notna()
    a, b = (np.frombuffer("".join(x[known]).encode(), np.uint8).reshape(-1, SAMPLES, 2) for x in (left, right))
    equal = (a == b).all(2).mean(1)
    near = np.where((left[known] == EMPTY) != (right[known] == EMPTY), 0.0, np.maximum(0.0, (equal - 1 / 256) / (1 - 1 / 256)))
    return pd.Series(near, index=left.index[known]).reindex(left.index)
