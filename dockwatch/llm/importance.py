"""Importance resampling: draw the documents that look most like a target collection.

Every document is a bag of hashed word runs. The log ratio of how often the target and the
corpus use a bucket is that bucket's gain; a document's weight is the sum over its features.
Adding Gumbel noise and taking the highest scores draws without replacement, in proportion
to the weights. The noise comes from the document's id, so every run draws the same rows.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.common import numbered, saved

GAIN_UNIT = 1000      # weights and scores are whole thousandths of a natural logarithm
NOISE_RANGE = 1 << 32

# Letters in lower case, digits and all bytes of other scripts stay; anything else parts words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


@dataclass(frozen=True)
class Resampling:
    """What is drawn: ``percent`` of the documents with at least ``least_words`` words."""

    longest_run: int = 1   # features are runs of 1 to this many words
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


def word_runs(text: str | None, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by a space.

    The checksum of a run is carried on to the next word, so no run is ever written out.
    """
    words = text.encode().translate(WORD_BYTES).split() if text else []
    runs = list(map(crc32, words))
    features = runs
    spaced = [b" " + w for w in words] if longest > 1 else []
    for n in range(1, longest):
        runs = list(map(crc32, spaced[n:], runs))
        features = features + runs
    return len(words), features


def bucket_counts(texts: DataFrame, how: Resampling) -> list[int]:
    """How many features of all whole texts fall into each bucket."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update([f % how.buckets for f in word_runs(text.as_py(), how.longest_run)[1]])
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()),
                                          pa.array(list(seen.values()), pa.int64())], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    counts = [0] * how.buckets
    for bucket, n in sums.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """What a feature of each bucket adds to a weight; every bucket starts with one feature."""
    s_all, t_all, n = sum(corpus), sum(target), len(corpus)
    return [math.floor(GAIN_UNIT * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
            for s, t in zip(corpus, target)]


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise that depends on the id alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-GAIN_UNIT * math.log(-math.log((h + 0.5) / NOISE_RANGE)))


def resample(docs: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """Every document with ``n_features, weight, score`` and its ``rank`` if it is drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are not read.
    Null and empty texts have no features and weight 0. Ties go to the smaller id; a null id
    comes last. Repeated rows count and are drawn one by one. An empty target leaves every
    bucket's gain to the corpus alone; an empty table of documents gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, how), bucket_counts(target, how))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            sizes, weights, long_enough = [], [], []
            for text in batch["text"]:
                words, features = word_runs(text.as_py(), how.longest_run)
                sizes.append(len(features))
                weights.append(sum([gains[f % how.buckets] for f in features]))
                long_enough.append(words >= how.least_words)
            scores = [w + noise(i, how.seed) for w, i in zip(weights, ids)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (ids, sizes, weights, scores)), pa.array(long_enough)],
                ["doc_id", "n_features", "weight", "score", "eligible"])

    rows = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, n_features long, weight long, score long, eligible boolean"), "scored")
    drawn = how.percent * rows.filter("eligible").count() // 100
    ranked = numbered(rows, F.col("eligible").desc(), F.col("score").desc(),
                      F.col("doc_id").asc_nulls_last(), name="place", purpose="ranked")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
