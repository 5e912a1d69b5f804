"""Removal of long passages that occur earlier in the corpus, byte by byte.

Anchors chosen by content lie in every stretch of 100 bytes, at the same place in all copies
of it. Where an anchor's first bytes recur, the text around its occurrences is sorted as
suffixes, to the right and to the left; the sorted orders and their shared prefixes show
exactly which 100-byte strings around an anchor also start earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockwatch.llm.common import numbered, saved, whole_groups
from dockwatch.llm.suffix_order import deep_shallow

MATCH_BYTES = 100
ANCHOR_BYTES = 32                        # a power of two
REACH = MATCH_BYTES - ANCHOR_BYTES       # a match starts at most this far before its anchor
LEFT, RIGHT = 72, 104                    # context kept on either side, in whole longs
HOT_ANCHORS = 10_000                     # more occurrences are grouped by longer keys
GROUPED_ROWS = 100_000                   # contexts sorted together
LAST_ID = 2 ** 63 - 1                    # documents without an id come after all others

BYTE_HASH = np.random.default_rng(21).integers(0, 2 ** 64, 256, dtype=np.uint64)
STEP = 0x9E3779B97F4A7C15


def _rolling(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on; ``size`` is a power of two."""
    h, span = BYTE_HASH[raw], 1
    while span < size:
        h = h[:-span] * np.uint64(pow(STEP, span, 2 ** 64)) + h[span:]
        span *= 2
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``size`` values from each position on."""
    span = 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - size + span], values[size - span:]) if span < size else values


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text: the smallest hashes of each match length."""
    if len(raw) < MATCH_BYTES:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    h = _rolling(raw, ANCHOR_BYTES)
    least = _sliding(h, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    chosen = np.flatnonzero(h == _sliding(np.concatenate((edge, least, edge)), REACH + 1, np.maximum))
    return chosen, h[chosen]


def repeated_around(rights: np.ndarray, lefts: np.ndarray, right_len: np.ndarray,
                    left_len: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, how far before it the first and the last repeated match start.

    ``rights`` holds the bytes from the anchor on, ``lefts`` those before it from right to
    left. A match that starts ``k`` bytes before its anchor recurs where ``k`` bytes to the
    left and ``MATCH_BYTES - k`` to the right agree: two runs of the sorted orders. It counts
    if the other occurrence has a smaller ``order``. Returns -1 where nothing is repeated.
    """
    n = len(order)
    by_right, right_shared = deep_shallow(rights)
    by_left, left_shared = deep_shallow(lefts)
    in_right, in_left = np.empty(n, np.int64), np.empty(n, np.int64)
    in_right[by_right], in_left[by_left] = np.arange(n), np.arange(n)
    nearest, farthest = np.full(n, -1), np.full(n, -1)
    by_order = np.argsort(order, kind="stable")
    for k in range(REACH + 1):
        rows = by_order[((left_len >= k) & (right_len >= MATCH_BYTES - k))[by_order]]
        if not len(rows):
            continue
        right_run = np.cumsum(right_shared < MATCH_BYTES - k)[in_right[rows]]
        left_run = np.cumsum(left_shared < k)[in_left[rows]]
        run = right_run * (n + 1) + left_run
        sort = np.argsort(run, kind="stable")
        rows, run = rows[sort], run[sort]
        start = np.maximum.accumulate(np.where(np.diff(run, prepend=-1) != 0, np.arange(len(run)), 0))
        later = rows[order[rows] != order[rows[start]]]
        farthest[later] = k
        nearest[later[nearest[later] < 0]] = k
    return nearest, farthest


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by ``spans``."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``anchor, doc_no, at`` for every anchor of the texts."""
    for batch in batches:
        for doc_no, body in zip(batch["doc_no"].to_pylist(), batch["body"]):
            at, h = anchors(np.frombuffer(body.as_py().encode(), np.uint8))
            if len(at):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array(np.full(len(at), doc_no)),
                     pa.array(at.astype(np.int32))], ["anchor", "doc_no", "at"])


CONTEXT = "key long, doc_no long, at int, left_len int, right_len int, around binary"


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor. Of equal contexts in one document all but the
    first are repeated as far as they reach, so they go on without their text."""
    for batch in batches:
        for doc_no, body, places in zip(batch["doc_no"].to_pylist(), batch["body"], batch["places"]):
            raw = np.frombuffer(body.as_py().encode(), np.uint8)
            at = np.array(places.values.field("at"))
            hot = np.array(places.values.field("hot"))
            order = np.argsort(at)
            at, hot = at[order].astype(np.int64), hot[order]
            padded = np.concatenate((np.zeros(LEFT, np.uint8), raw, np.zeros(RIGHT, np.uint8)))
            around = np.lib.stride_tricks.sliding_window_view(padded, LEFT + RIGHT)[at]
            left, right = np.minimum(at, REACH), np.minimum(len(raw) - at, MATCH_BYTES)
            reach = REACH + MATCH_BYTES
            first: set[bytes] = set()
            texts = []
            for row, whole in zip(around, left + right == reach):
                text = row.tobytes()
                texts.append(None if whole and text in first else text)
                first.add(text)
            h = _rolling(padded, ANCHOR_BYTES)
            key = h[at + LEFT].view(np.int64)
            rows = [pa.array(key), pa.array(np.full(len(at), doc_no)), pa.array(at.astype(np.int32)),
                    pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)),
                    pa.array(texts, pa.binary())]
            names = ["key", "doc_no", "at", "left_len", "right_len", "around"]
            table = pa.RecordBatch.from_arrays(rows, names)
            if not hot.any():
                yield table
                continue
            # A match reaches 32 bytes or more beyond one end of its anchor: group by either.
            yield table.filter(pa.array(~hot))
            for beside in (ANCHOR_BYTES, -ANCHOR_BYTES):
                longer = (key.view(np.uint64) * np.uint64(STEP) + h[at + LEFT + beside]
                          + np.uint64(beside > 0)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(longer), *rows[1:]], names) \
                    .filter(pa.array(hot))


def _resolved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_no, start, end`` of what is repeated around the anchors of whole key groups."""
    for table in whole_groups(batches, "key", GROUPED_ROWS):
        doc_no, at = table["doc_no"].to_numpy(), table["at"].to_numpy().astype(np.int64)
        left, right = table["left_len"].to_numpy(), table["right_len"].to_numpy()
        nearest, farthest = np.zeros(len(at), np.int64), np.full(len(at), REACH)
        kept = np.flatnonzero(table["around"].is_valid().to_numpy())
        if len(kept):
            data = b"".join(table["around"].drop_null().to_pylist())
            around = np.frombuffer(data, np.uint8).reshape(len(kept), LEFT + RIGHT)
            rank = np.empty(len(kept), np.int64)
            rank[np.lexsort((at[kept], doc_no[kept]))] = np.arange(len(kept))
            pair = np.stack((doc_no[kept], at[kept]), 1)[np.argsort(rank)]
            same = np.concatenate(([0], np.cumsum((np.diff(pair, axis=0) != 0).any(1))))
            nearest[kept], farthest[kept] = repeated_around(
                np.ascontiguousarray(around[:, LEFT:]), np.ascontiguousarray(around[:, LEFT - 1::-1]),
                right[kept], left[kept], same[rank])
        hit = nearest >= 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_no[hit]), pa.array((at - farthest)[hit]),
             pa.array((at + MATCH_BYTES - nearest)[hit])], ["doc_no", "start", "end"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated spans."""
    for batch in batches:
        rows = []
        for doc_no, body, spans in zip(batch["doc_no"].to_pylist(), batch["body"],
                                       batch["spans"].to_pylist()):
            raw, runs = body.as_py().encode(), merged([(s["start"], s["end"]) for s in spans])
            bounds = [0, *[x for run in runs for x in run], len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            rows.append((doc_no, len(raw) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(),
                         [{"start": a, "end": b} for a, b in runs]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.string()),
             pa.array([r[4] for r in rows], pa.list_(pa.struct([("start", pa.int64()),
                                                                ("end", pa.int64())])))],
            ["doc_no", "n_removed", "n_spans", "kept_sha256", "removed"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed``.

    A byte is removed if a string of ``MATCH_BYTES`` bytes that covers it also starts earlier,
    in a document with a smaller ``doc_id`` or before in the same one; ``removed`` lists the
    maximal runs as byte offsets. Texts are UTF-8, null counts as empty. Documents without an
    id come last; different texts under one id are ordered by their digest, and of rows equal
    in both one comes first. An empty table gives no rows.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
                        F.sha2(body, 256).alias("digest"), body.alias("body"))
    keys = (texts.groupBy("id", "digest", F.octet_length("body").cast("long").alias("n_bytes"))
            .agg(F.count(F.lit(1)).alias("copies")))
    rows = numbered(keys, F.asc("id"), F.asc("digest"), name="doc_no")
    first = rows.groupBy("digest").agg(F.min("doc_no").alias("first_no"))
    rows = saved(rows.join(first, "digest"), "texts")

    # Copies of a whole text are settled by its first document; only that one is searched.
    searched = rows.filter((F.col("doc_no") == F.col("first_no")) & (F.col("n_bytes") >= MATCH_BYTES)) \
                   .select("id", "digest", "doc_no")
    found = texts.join(searched, ["id", "digest"]).select("doc_no", "body") \
                 .mapInArrow(_found, "anchor long, doc_no long, at int")
    places = (found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
              .filter("n > 1").groupBy("doc_no")
              .agg(F.collect_list(F.struct("at", (F.col("n") > HOT_ANCHORS).alias("hot"))).alias("places")))
    spans = (texts.join(searched.join(places, "doc_no"), ["id", "digest"])
             .select("doc_no", "body", "places").mapInArrow(_contexts, CONTEXT)
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(_resolved, "doc_no long, start long, end long")
             .groupBy("doc_no").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    cut = (texts.join(searched.join(spans, "doc_no"), ["id", "digest"])
           .select("doc_no", "body", "spans")
           .mapInArrow(_cut, "doc_no long, n_removed long, n_spans long, kept_sha256 string, "
                             "removed array<struct<start: long, end: long>>")
           .dropDuplicates(["doc_no"]))

    whole = (F.col("n_bytes") >= MATCH_BYTES) & ((F.col("copy") > 1) | (F.col("doc_no") != F.col("first_no")))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    nothing = F.array().cast("array<struct<start: long, end: long>>")
    return (rows.join(cut, "doc_no", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"), "n_bytes",
                    F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0)))
                    .alias("n_removed"),
                    F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long")
                    .alias("n_spans"),
                    F.when(whole, F.sha2(F.lit(""), 256))
                    .otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
                    F.when(whole, everything).otherwise(F.coalesce("removed", nothing)).alias("removed")))
