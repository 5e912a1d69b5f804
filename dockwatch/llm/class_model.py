"""A class-based word model: exchange clustering, class transitions and word emissions.

The probability of a word is that of its class after the previous word's class, times that of
the word within its class. Classes come from exchange clustering: each unit moves to the class
in which the class bigrams of the corpus become most likely, until the rounds are over.

A unit is one of the most frequent words, or an ending that less frequent words share. So every
word has a class, also one that was never seen, and the tables that travel with tasks have a
fixed size. The counts of all words grow with the corpus: they stay in a table of their own,
which scoring joins by word. The most frequent words are looked up on the way, so no key of
that join is a hot one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.common import saved

CLASSES = 64           # class 0 holds the end mark alone
ROUNDS = 12
TURNS = 4              # a unit may move in every fourth round
UNIT_WORDS = 8_192     # at most; most frequent words: each is clustered by itself
UNIT_ENDINGS = 1_024   # at most; most frequent endings of the other words
COMMON_WORDS = 65_536  # at most; most frequent words whose counts travel with every task
ENDING = 3             # bytes
UNSEEN = 0.5           # added to every count of a word
PRIOR_WEIGHT = 1.0     # transitions from a class that are believed in before any is seen
UNITS_TOGETHER = 256   # units whose neighbours are stored in one file
HELD_ROWS = 1_000_000  # distinct words that a task holds before it passes them on
HELD_TOKENS = 8_000_000  # tokens whose pairs a task holds, at most a text more
FIGURES = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
END = b""              # the end mark; no word is empty


@dataclass(frozen=True)
class Units:
    """What stands for a word in the clustering; unit 0 is the end mark, the last one the rest."""

    words: list[bytes]
    endings: list[bytes]

    @property
    def size(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def lookup(self) -> Callable[[list[bytes]], list[int]]:
        words = {w: i for i, w in enumerate(self.words, 1)}
        endings = {w: i for i, w in enumerate(self.endings, len(words) + 1)}
        rest = self.size - 1
        return lambda text: [words.get(w) or endings.get(w[-ENDING:], rest) for w in text]


@dataclass(frozen=True)
class ClassModel:
    vocabulary: DataFrame        # word binary, n long: all words of the training texts
    common: dict[bytes, int]     # the most frequent of them
    tokens: int                  # all training tokens
    distinct: int                # different ones
    ends: int                    # end marks among them
    units: Units
    classes: np.ndarray          # class of every unit
    transitions: np.ndarray      # log10 probability of a class (column) after another (row)
    class_sizes: np.ndarray      # log10 of what a word's count is divided by within its class


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.encode().lower().split() if text else []


def word_counts(texts: DataFrame) -> DataFrame:
    """How often every word and the end mark occur: ``word, n``."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()),
                                               pa.array(list(seen.values()), pa.int64())], ["word", "n"])
            seen.clear()
            return rows

        for batch in batches:
            for text in batch["text"]:
                seen.update(split_words(text.as_py()))
                seen[END] += 1
                if len(seen) >= HELD_ROWS:
                    yield passed_on()
        yield passed_on()

    return texts.select("text").mapInArrow(counted, "word binary, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def least_count(rows: DataFrame, most: int) -> int:
    """The least ``n`` that no more than ``most`` of ``rows`` reach; equal counts stay together."""
    by_count = rows.groupBy("n").agg(F.count(F.lit(1)).alias("rows"))  # few rows: one per count
    reach = by_count.select("n", F.sum("rows").over(Window.orderBy(F.desc("n"))).alias("reach"))
    least = reach.where(F.col("reach") <= most).agg(F.min("n")).first()[0]
    return 1 << 62 if least is None else least


def chosen_units(vocabulary: DataFrame, common: dict[bytes, int]) -> tuple[Units, np.ndarray]:
    """The units, and how many different words each stands for."""
    words = vocabulary.filter(F.col("word") != END)
    least = least_count(words, min(UNIT_WORDS, COMMON_WORDS))
    frequent = [w for w, n in common.items() if n >= least]
    rest = words.filter(F.col("n") < least)
    endings = saved(rest.groupBy(F.expr(f"right(hex(word), {2 * ENDING})").alias("ending"))
                    .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")), "endings")
    first = endings.filter(F.col("n") >= least_count(endings, UNIT_ENDINGS)).orderBy("ending").collect()
    units = Units(frequent, [bytes.fromhex(r.ending) for r in first])
    others = rest.count() - sum(r.words for r in first)
    return units, np.array([1, *[1] * len(frequent), *[r.words for r in first], others])


def neighbours(texts: DataFrame, units: Units) -> DataFrame:
    """Per unit, how often each other unit stands before it and behind it: ``unit, places``.

    An end mark stands before and behind every text. A row is no longer than the units are many.
    """
    def paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, size = units.lookup(), units.size
        held: list[int] = [0]

        def passed_on() -> pa.RecordBatch:
            row = np.array(held)
            pairs, n = np.unique(row[:-1] * size + row[1:], return_counts=True)
            held[:] = [0]
            return pa.RecordBatch.from_arrays(
                [pa.array(pairs // size, pa.int32()), pa.array(pairs % size, pa.int32()), pa.array(n)],
                ["before", "behind", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.extend(find(split_words(text.as_py())))
                held.append(0)
                if len(held) >= HELD_TOKENS:
                    yield passed_on()
        yield passed_on()

    pairs = texts.select("text").mapInArrow(paired, "before int, behind int, n long") \
        .groupBy("before", "behind").agg(F.sum("n").alias("n"))
    parts = max(1, units.size // UNITS_TOGETHER)
    return pairs.select(F.expr(
        "inline(array(struct(before AS unit, true AS is_behind, behind AS other, n),"
        " struct(behind AS unit, false AS is_behind, before AS other, n)))")) \
        .repartition(parts, "unit").groupBy("unit").agg(F.collect_list(F.struct("is_behind", "other", "n")).alias("places"))


def _sides(row: pa.ListScalar, classes: np.ndarray, leave_out: int | None = None
           ) -> tuple[np.ndarray, np.ndarray]:
    """Counts by class of what stands before and behind a unit."""
    behind, other, n = (row.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    if leave_out is not None:
        n = np.where(other == leave_out, 0, n)
    return tuple(np.bincount(classes[other[side]], n[side], CLASSES) for side in (~behind, behind))


def class_bigrams(places: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class (column) follows each other class (row)."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES))
        for batch in batches:
            for unit, row in zip(batch["unit"].to_pylist(), batch["places"]):
                total[classes[unit]] += _sides(row, classes)[1]
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.flat[cells].astype(np.int64))],
                                         ["cell", "n"])

    table = np.zeros(CLASSES * CLASSES)
    for cell, n in places.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        table[cell] = n
    return table.reshape(CLASSES, CLASSES)


def entropy_terms(x: np.ndarray) -> np.ndarray:
    """x log x, and 0 for 0."""
    return x * np.log(np.maximum(x, 1))


def likelihood(bigrams: np.ndarray) -> float:
    """Log-likelihood of the corpus under its class bigrams, but for a constant."""
    return float(entropy_terms(bigrams).sum() - entropy_terms(bigrams.sum(0)).sum()
                 - entropy_terms(bigrams.sum(1)).sum())


def best_class(own: int, before: np.ndarray, behind: np.ndarray, bigrams: np.ndarray) -> int:
    """The class in which a unit with these neighbours makes the corpus most likely."""
    table = bigrams.copy()
    table[:, own] -= before
    table[own] -= behind
    change = np.zeros(CLASSES)
    for counts, rows in ((before, table), (behind, table.T)):
        at = np.flatnonzero(counts)
        change += (entropy_terms(rows[at] + counts[at, None]) - entropy_terms(rows[at])).sum(0)
        totals = rows.sum(0)
        change -= entropy_terms(totals + counts.sum()) - entropy_terms(totals)
    change[0] = -np.inf
    return int(change.argmax())


def exchanged(places: DataFrame, units: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every unit, and the class bigrams, after ``ROUNDS`` rounds of exchange.

    All units of a round are judged by the same counts, so only some of them may move at once;
    a round that makes the corpus less likely is taken back.
    """
    classes = 1 + np.arange(units) % (CLASSES - 1)
    classes[0] = 0
    bigrams = class_bigrams(places, classes)
    for turn in range(ROUNDS):
        def moved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["unit"].to_pylist()
                found = [best_class(classes[u], *_sides(row, classes, u), bigrams)
                         for u, row in zip(ids, batch["places"])]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.int64())],
                                                 ["unit", "class"])

        free = places.filter((F.col("unit") > 0) & (F.col("unit") % TURNS == turn % TURNS))
        moves = free.mapInArrow(moved, "unit long, class long").collect()  # a row per unit at most
        new = classes.copy()
        for unit, found in moves:
            new[unit] = found
        if (new == classes).all():
            continue
        after = class_bigrams(places, new)
        if likelihood(after) > likelihood(bigrams):
            classes, bigrams = new, after
    return classes, bigrams


def fit(texts: DataFrame) -> ClassModel:
    """Learn the model from all rows of ``text``; a null text is an end mark alone.

    Without any row the model knows no word, and every token has the same probability.
    """
    vocabulary = saved(word_counts(texts), "vocabulary")
    tokens, distinct, ends = vocabulary.agg(*[F.coalesce(c, F.lit(0)) for c in (
        F.sum("n"), F.count(F.lit(1)), F.sum(F.when(F.col("word") == END, F.col("n"))))]).first()
    words = vocabulary.filter(F.col("word") != END)
    common = {bytes(w): n for w, n in words.filter(F.col("n") >= least_count(words, COMMON_WORDS))
              .orderBy(F.desc("n"), "word").collect()}
    units, words = chosen_units(vocabulary, common)
    places = saved(neighbours(texts, units), "neighbours")
    classes, bigrams = exchanged(places, units.size)
    share = (bigrams.sum(0) + 1) / (bigrams.sum() + CLASSES)
    transitions = (bigrams + PRIOR_WEIGHT * share) / (bigrams.sum(1, keepdims=True) + PRIOR_WEIGHT)
    sizes = bigrams.sum(0) + UNSEEN * (np.bincount(classes, words, CLASSES) + 1)
    return ClassModel(vocabulary, common, tokens, distinct, ends, units, classes,
                      np.log10(transitions), np.log10(sizes))


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``docs`` without ``text``, with the log10 probability of every whole text.

    Adds ``n_tokens`` (words and an end mark), ``n_known`` (those seen in training),
    ``base_score`` (each token by its own frequency) and ``score`` (the class model); columns
    of these names are replaced. A null text counts as empty. Repeated rows each get their result; no rows give no rows.
    """
    kept = [c for c in docs.columns if c not in ("text", *FIGURES)]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
                       + ["_row long", "_others array<binary>", *map(" ".join, FIGURES.items())])
    units, classes, common = model.units, model.classes, model.common
    transitions, sizes = model.transitions, model.class_sizes
    base_size = np.log10(model.tokens + UNSEEN * (model.distinct + 1))
    end, end_seen = float(np.log10(model.ends + UNSEEN)), model.ends > 0

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = units.lookup()
        logs = dict(zip(common, np.log10(np.fromiter(common.values(), float, len(common)) + UNSEEN).tolist()))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            others, results = [], []
            for text in batch["text"]:
                words = split_words(text.as_py())
                path = classes[[0, *find(words), 0]]
                seen = list(map(logs.get, words))
                rare = [w for w, s in zip(words, seen) if s is None]
                counts = sum([s for s in seen if s is not None], end)
                others.append(rare)
                results.append((len(words) + 1, len(words) - len(rare) + end_seen,
                                counts - base_size * (len(words) + 1),
                                counts + transitions[path[:-1], path[1:]].sum() - sizes[path[1:]].sum()))
            if results:
                columns = [pa.array(x, t) for x, t in zip(zip(*results), (pa.int64(), pa.int64(),
                                                                          pa.float64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), pa.array(np.arange(row, row + len(results))),
                     pa.array(others, pa.list_(pa.binary())), *columns],
                    [*kept, "_row", "_others", *FIGURES])
                row += len(results)

    rows = saved(docs.select(*kept, "text").mapInArrow(scored, schema), "scored")
    sums = (rows.select("_row", F.explode("_others").alias("word"))
            .join(model.vocabulary, "word", "left").groupBy("_row")
            .agg(F.count("n").alias("_known"),
                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("_logs")))
    zero = F.lit(0)
    return rows.join(sums, "_row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("_known", zero)).alias("n_known"),
        *[(F.col(c) + F.coalesce("_logs", zero)).alias(c) for c in ("base_score", "score")])
