"""Near-duplicate documents by order MinHash and banded alignment.

Every distinct text is cut into runs of five words, each labelled with how often it has
occurred before. A sketch keeps the few labelled runs with the smallest hashes, in text
order, so it agrees for texts that share content in the same order. Texts with an equal
sketch are candidates; aligning their words within a band decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockwatch.llm.common import saved
from dockwatch.llm.exact_dedup import folded
from dockwatch.operators.spatial import connected_components

SHINGLE_WORDS = 5
SKETCHES = 40
KEPT = 3          # runs per sketch: texts that keep 90 % of their words share one with p > 0.94
SIMILARITY = 0.9  # least share of words that stay in place
SHORT = 150       # words that are aligned in full at once
BLOCK = 256       # texts of a bucket that are compared with as many others at a time
BINS = 1024       # hashed words counted to tell unlike texts apart

SEEDS = np.random.default_rng(11).integers(1, 2 ** 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
BYTE_HASH = np.random.default_rng(12).integers(0, 2 ** 63, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word between ASCII white space."""
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts[0]
    place = np.arange(first, len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    letters = np.where(inside[first:], _mix(BYTE_HASH[raw[first:]] + place.astype(np.uint64) * STEP),
                       np.uint64(0))
    return _mix(np.add.reduceat(letters, starts - first) + (ends - starts).astype(np.uint64))


def sketches(words: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of a text given by its word hashes; none for no words."""
    if not len(words):
        return np.empty(0, np.int64)
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = _mix(runs * STEP + words[k:len(words) - size + 1 + k])
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    at = np.arange(len(runs))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    labelled = _mix(runs + occurrence * STEP)
    kept = min(KEPT, len(runs))
    keys = _mix(labelled[None, :] * SEEDS[:, None])
    least = np.argpartition(keys, kept - 1, axis=1)[:, :kept] if kept < len(runs) \
        else np.tile(at, (SKETCHES, 1))
    in_order = labelled[np.sort(least, axis=1)]
    out = np.arange(SKETCHES, dtype=np.uint64)
    for k in range(kept):
        out = _mix(out * STEP + in_order[:, k])
    return out.view(np.int64)


def alike(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the edit distance of two word sequences leaves ``similarity`` of the longer one.

    What the texts share at their ends is left out. Long rests are aligned in a narrow band
    first, which settles texts with few edits, and in full only if that does not decide.
    """
    longest = max(len(a), len(b))
    most = int((1 - similarity) * longest + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    n = min(len(a), len(b))
    if np.count_nonzero(a[:n] != b[:n]) + longest - n <= most:
        return True
    start = int(np.argmin(np.append(a[:n] == b[:n], False)))
    a, b, n = a[start:], b[start:], n - start
    end = int(np.argmin(np.append(a[::-1][:n] == b[::-1][:n], False)))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if len(a) > SHORT:
        pairs = [x[1:].astype(np.uint64) * STEP + x[:-1] for x in (a, b)]
        for own, other in (pairs, pairs[::-1]):  # an edit breaks two neighbouring pairs of words
            if len(own) - np.count_nonzero(np.isin(own, other)) > 2 * most:
                return False
        few = min(most, 8)
        if banded_distance(a, b, few, few) <= few:
            return True
    return distance(a.tolist(), b.tolist()) <= most


def distance(a: list[int], b: list[int]) -> int:
    """Edit distance of ``a`` and ``b``, with a column of the table held in the bits of two numbers:
    where it rises and where it falls from one word of ``a`` to the next."""
    if not a:
        return len(b)
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    last, every = 1 << (len(a) - 1), (1 << len(a)) - 1
    rises, falls, edits = every, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        level = same | falls
        across = (((same & rises) + rises) ^ rises) | same
        more, less = falls | (every & ~(across | rises)), rises & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        rises, falls = (less | ~(level | more)) & every, more & level & every
    return edits


def banded_distance(a: np.ndarray, b: np.ndarray, band: int, most: int) -> int:
    """Edit distance of ``a`` and ``b`` over alignments that stay within ``band`` places of the
    diagonal, or ``most + 1`` if it is above ``most``.

    With each further edit the alignment reaches further on every diagonal of the band, and
    then runs on over equal words. Runs are looked up block by block, so memory stays bounded.
    """
    shift = np.arange(-band, band + 1)
    end = band + len(b) - len(a)
    if not 0 <= end < len(shift):
        return most + 1
    limit = np.minimum(len(a), len(b) - shift)  # where a diagonal leaves the texts
    reach = np.full(len(shift), -1)
    reach[band] = 0
    for edits in range(most + 1):
        if edits:
            inserted = np.concatenate(([-1], reach[:-1]))
            removed = np.concatenate((reach[1:], [-1]))
            reach = np.maximum(inserted, np.maximum(reach, removed) + (np.maximum(reach, removed) >= 0))
            reach = np.where((reach + shift >= 0) & (reach >= 0), np.minimum(reach, limit), -1)
        running = np.flatnonzero((reach >= 0) & (reach < limit))
        width = 8
        while len(running):  # run on over equal words, in growing steps
            at = reach[running, None] + np.arange(width)
            inside = at < limit[running, None]
            same = inside & (a[np.where(inside, at, 0)]
                             == b[np.where(inside, at + shift[running, None], 0)])
            steps = np.where(same.all(1), width, same.argmin(1))
            reach[running] += steps
            running = running[steps == width]
            width = min(width * 2, 1024)
        if reach[end] >= len(a):
            return edits
    return most + 1


def classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, text_key``.

    ``class_id`` is the smallest ``doc_id`` of the documents linked with it, directly or over
    others. Texts equal but for the case of A-Z count as one text; null and empty texts form
    one class. Rows with a null id take part, and give their class a null id only if all are
    null. Repeated rows each get their result; an empty table gives no rows.
    """
    text_key = F.md5(folded(F.col("text")))

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                found.append(sketches(word_hashes(text.as_py())))
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(found, pa.list_(pa.int64()))],
                                             ["text_key", "sketch"])

    members = docs.select("doc_id", text_key.alias("text_key"))
    texts = docs.select(text_key.alias("text_key"), folded(F.col("text")).alias("text"))
    one_each = (texts.mapInArrow(sketched, "text_key string, sketch array<long>")
                .groupBy("text_key").agg(F.first("sketch").alias("sketch")))
    known = saved(one_each, "sketches")
    entries = known.select("text_key", F.posexplode("sketch").alias("part", "value"))
    pairs = saved(candidates(entries), "candidates")
    words = word_lists(texts, pairs)
    links = starred(verified(words, pairs))
    labels = connected_components(
        docs.sparkSession, members.select(F.col("text_key").alias("id")).distinct(), both_ways(links))
    labels = joined(labels, saved(crossing(known, words, labels), "crossing"))
    labelled = saved(members.join(labels, F.col("text_key") == F.col("id")).drop("id"), "labelled")
    sizes = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"),
                                          F.count(F.lit(1)).alias("class_size"))
    return labelled.join(sizes, "label").select("doc_id", "class_id", "class_size", "text_key")


def candidates(entries: DataFrame) -> DataFrame:
    """Distinct pairs ``src, dst`` of texts that share a sketch.

    Each text is paired with the first text of its bucket and with the one before it, so a
    bucket gives pairs in proportion to its size. That is all pairs of up to three texts;
    ``crossing`` compares what else shares a bucket and is not linked by these.
    """
    bucket = Window.partitionBy("part", "value").orderBy("text_key")
    met = entries.select(
        "text_key", F.first("text_key").over(bucket).alias("leader"),
        F.lag("text_key").over(bucket).alias("before"))
    return (met.filter("before IS NOT NULL")
            .select("text_key", F.explode(F.array_distinct(F.array("leader", "before"))).alias("other"))
            .select(F.least("text_key", "other").alias("src"), F.greatest("text_key", "other").alias("dst"))
            .distinct())


def starred(links: DataFrame) -> DataFrame:
    """Links between the same texts as ``links``, directly or over others, but fewer: whatever
    links to a text is linked to the smallest one among them instead."""
    centre = F.min("src").over(Window.partitionBy("dst"))
    return (links.select(F.explode(F.array("src", "dst")).alias("dst"), centre.alias("src"))
            .filter("src != dst").distinct())


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))


def word_lists(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``text_key, words`` of the texts in ``pairs``; words are 32-bit hashes."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(word_hashes(t.as_py()) >> np.uint64(32)).astype("<u4").tobytes()
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(words, pa.binary())],
                                             ["text_key", "words"])

    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("text_key")).distinct()
    return saved(texts.join(wanted, "text_key", "left_semi")
                 .mapInArrow(hashed, "text_key string, words binary")
                 .groupBy("text_key").agg(F.first("words").alias("words")), "words")


def verified(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` whose texts align."""
    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [alike(np.frombuffer(a.as_py(), "<u4"), np.frombuffer(b.as_py(), "<u4"))
                    for a, b in zip(batch["a"], batch["b"])]
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    a = words.select(F.col("text_key").alias("src"), F.col("words").alias("a"))
    b = words.select(F.col("text_key").alias("dst"), F.col("words").alias("b"))
    return saved(pairs.join(a, "src").join(b, "dst").select("src", "dst", "a", "b")
                 .mapInArrow(aligned, "src string, dst string"), "links")


def crossing(known: DataFrame, words: DataFrame, labels: DataFrame) -> DataFrame:
    """Links ``src, dst`` between the labels of alike texts that share a bucket but no label.

    Every such pair is compared, in the first bucket it shares. Buckets whose texts all have one
    label, such as those of a large group of copies, are left out. A bucket is cut into blocks and
    each pair of blocks is a group of its own. Texts of the most frequent label of a bucket need
    no comparison with each other, so their blocks only meet those of the other texts.
    """
    bucket = ["part", "value"]
    labelled = known.join(labels.select(F.col("id").alias("text_key"), "label"), "text_key") \
                    .select("text_key", "label", F.posexplode("sketch").alias("part", "value"))
    mark = F.xxhash64("label")
    mixed = (labelled.groupBy(*bucket)
             .agg(F.count(F.lit(1)).alias("n"), F.min(mark).alias("least"), F.max(mark).alias("most"))
             .filter("n > 3 AND least != most").select(*bucket))
    inside = saved(labelled.join(mixed, bucket), "crowded")
    shape = (inside.groupBy(*bucket, "label").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*bucket).agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("n"))
             .filter("n > most.n")
             .select(*bucket, F.col("most.label").alias("main"),
                     F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("others"),
                     F.ceil(F.col("most.n") / BLOCK).alias("mains")))
    in_main, place = F.col("label") == F.col("main"), F.xxhash64("text_key")
    own = F.when(in_main, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others"))
    met = F.sequence(F.lit(0).cast("long"),
                     F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("mains")))
    blocks = (inside.join(shape, bucket).withColumn("own", own).withColumn("met", F.explode(met))
              .select("text_key", "label", *bucket, "own", F.least("own", "met").alias("low"),
                      F.greatest("own", "met").alias("high")))
    return (blocks.join(known, "text_key").join(words, "text_key").drop("text_key")
            .groupBy(*bucket, "low", "high").applyInArrow(_crossing, "src string, dst string").distinct())


def _crossing(block: pa.Table) -> pa.Table:
    """Links between the labels of one pair of blocks, or within one block."""
    part, low, high = (block[c][0].as_py() for c in ("part", "low", "high"))
    texts = [np.frombuffer(w.as_py(), "<u4") for w in block["words"]]
    names, label = np.unique(block["label"].to_numpy(), return_inverse=True)
    group = label.copy()
    sketch = np.array(block["sketch"].to_pylist(), np.int64)[:, :part]
    sizes = np.array([len(t) for t in texts])
    counts = np.stack([np.bincount(t % BINS, minlength=BINS) for t in texts]).astype(np.int32)
    own = block["own"].to_numpy()
    links = []
    for i in np.flatnonzero(own == low):
        other = np.flatnonzero((own == high) & (group != group[i]))
        if low == high:
            other = other[other > i]
        most = ((1 - SIMILARITY) * np.maximum(sizes[other], sizes[i]) + 1e-9).astype(np.int64)
        other = other[(abs(sizes[other] - sizes[i]) <= most) & ~(sketch[other] == sketch[i]).any(1)
                      # an edit takes one word away and brings one in
                      & (abs(counts[other] - counts[i]).sum(1) <= 2 * most)]
        for j in other:
            if group[i] != group[j] and alike(texts[i], texts[j]):
                links.append((names[label[i]], names[label[j]]))
                group[group == group[j]] = group[i]
    return pa.table({"src": pa.array([a for a, _ in links], pa.string()),
                     "dst": pa.array([b for _, b in links], pa.string())})


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``id, label``) where labels that ``links`` connect have become one."""
    if links.isEmpty():
        return labels
    edges = both_ways(links)
    new = connected_components(labels.sparkSession, edges.select(F.col("src").alias("id")).distinct(),
                               edges).select(F.col("id").alias("label"), F.col("label").alias("new"))
    return labels.join(new, "label", "left").select("id", F.coalesce("new", "label").alias("label"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left per class: the one with the smallest id.

    Where several rows of the class share that id and text, one of them stays.
    """
    found = classes(docs)
    keeper = found.groupBy("class_id").agg(F.min(F.struct("text_key", "doc_id")).alias("any"),
                                           F.min(F.when(F.col("doc_id") == F.col("class_id"),
                                                        F.col("text_key"))).alias("own")) \
        .select(F.col("class_id").alias("_id"), F.coalesce("own", "any.text_key").alias("_text"))
    keyed = docs.withColumn("_key", F.md5(folded(F.col("text"))))
    stays = saved(found.join(keeper, F.col("doc_id").eqNullSafe(F.col("_id"))
                             & (F.col("text_key") == F.col("_text")))
                  .groupBy("_id", "_text").agg(F.count(F.lit(1)).alias("_copies")), "kept")
    kept = keyed.join(stays, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text")))
    return kept.filter("_copies = 1").unionByName(
        kept.filter("_copies > 1").dropDuplicates(["_id", "_text"])).select(*docs.columns)
