"""Language identification by Bayesian fusion of four kinds of evidence.

The text gives a likelihood per language. Grouped sums of those likelihoods show how far
declared markup languages and address suffixes can be trusted and what each host usually
publishes; a host with few pages is smoothed towards its site, and the site towards all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.common import saved

TRAINING_ROWS = 2_000     # labelled documents the letter model is fitted on, at most
BUCKETS = 1 << 15         # hashed runs of three letters
LETTERS_TRUSTED = 300.0   # a text never counts for more than this many letters
LETTER_WEIGHT = 1 / 3     # neighbouring runs of three share letters
SMOOTHING = 20.0          # pages' worth of belief that a host takes over from its site
ACCEPTED = 0.5            # least probability of the best language
UNUSUAL = 11.0           # standard deviations below the usual fit at which a text is foreign

LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A"):ord("Z") + 1] += 32
LETTER = np.zeros(256, bool)
LETTER[ord("a"):ord("z") + 1] = True
LETTER[128:] = True


@dataclass
class LetterModel:
    languages: list[str]
    log_likelihood: np.ndarray  # BUCKETS x languages
    usual_fit: np.ndarray       # by language: mean log-likelihood of a run in texts not learnt from
    between: np.ndarray         # variance of that mean from text to text
    within: np.ndarray          # variance from run to run in a text

    def least_fit(self, runs: int) -> np.ndarray:
        """What the mean log-likelihood of a text of ``runs`` runs reaches in its own language."""
        return self.usual_fit - UNUSUAL * np.sqrt(self.between + self.within / runs)


def runs_of_three(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three bytes from each position on, and whether a letter is among them."""
    low = LOWER[values]
    code = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    is_letter = LETTER[low]
    return ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int32), \
        is_letter[:-2] | is_letter[1:-1] | is_letter[2:]


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LetterModel:
    """Fit letter frequencies on at most ``rows`` rows of ``doc_id, text, lang``.

    The sample is the rows with the smallest hash, the same on every run. Rows without text
    or label are passed over; with none left the model knows no language.
    """
    usable = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    chosen = (usable.select(F.xxhash64("doc_id", "lang").alias("h"), "doc_id")
              .orderBy("h", "doc_id").limit(rows).select("doc_id").distinct())
    sample = usable.join(F.broadcast(chosen), "doc_id").select("text", "lang")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                raw = np.frombuffer(text.as_py().encode(), np.uint8)
                if len(raw) > 2:
                    bucket, letters = runs_of_three(raw)
                    seen = np.bincount(bucket[letters], minlength=BUCKETS)
                    sums[lang] = sums.get(lang, 0) + seen
        for lang, seen in sums.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at.astype(np.int32)),
                                              pa.array(seen[at])], ["lang", "bucket", "n"])

    counts = (sample.mapInArrow(counted, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts.lang.unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = counts[counts.lang == lang]
        table[own.bucket, k] += own.n
    return LetterModel(languages, np.log(table / table.sum(0)).astype(np.float32),
                       *usual_fit(sample, languages, table))


def usual_fit(sample: DataFrame, languages: list[str], table: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How well texts fit their own language: the last three fields of ``LetterModel``.

    Each text is taken out of the counts in ``table`` before it is measured by them.
    """
    place, totals = {lang: k for k, lang in enumerate(languages)}, table.sum(0)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                raw = np.frombuffer(text.as_py().encode(), np.uint8)
                if len(raw) > 2:
                    bucket, letters = runs_of_three(raw)
                    found, at, n = np.unique(bucket[letters], return_inverse=True, return_counts=True)
                    if len(at):
                        k = place[lang]
                        fit = np.log((table[found, k] - n) / (totals[k] - len(at)))[at]
                        rows.append((k, fit.mean(), fit.var()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 3,
                                                (pa.int32(), pa.float64(), pa.float64()))],
                ["k", "fit", "spread"])

    rows = (sample.mapInArrow(measured, "k int, fit double, spread double").groupBy("k")
            .agg(F.avg("fit"), F.var_pop("fit"), F.avg("spread")).collect())
    found = np.zeros((3, len(languages)))
    for k, *figures in rows:
        found[:, k] = figures
    return tuple(found)


def text_evidence(texts: DataFrame, model: LetterModel) -> DataFrame:
    """Add ``likelihood``, an array with the log-likelihood of the text in each language,
    ``fits``, whether the text is as likely as others of that language, and ``letters``; ``text``
    is dropped. Whole texts are read."""
    kept = [c for c in texts.columns if c != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema
                        if f.name != "text"] + ["likelihood array<double>", "fits array<boolean>", "letters long"])
    languages, table = len(model.languages), model.log_likelihood

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, letters = np.zeros((batch.num_rows, languages)), np.zeros(batch.num_rows, np.int64)
            fits = np.zeros((batch.num_rows, languages), bool)
            for i, text in enumerate(batch["text"]):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if len(raw) < 3:
                    continue
                bucket, is_letter = runs_of_three(raw)
                seen = bucket[is_letter]
                letters[i] = len(seen)
                if len(seen):
                    trust = LETTER_WEIGHT * min(1.0, LETTERS_TRUSTED / len(seen))
                    sums = table[seen].sum(0, dtype=np.float64)
                    scores[i], fits[i] = trust * sums, sums / len(seen) >= model.least_fit(len(seen))
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * languages)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (scores, fits)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *lists, pa.array(letters)],
                                             [*kept, "likelihood", "fits", "letters"])

    return texts.mapInArrow(scored, schema)


def _shares(weights: list[Column]) -> list[Column]:
    total = sum(weights[1:], weights[0])
    return [w / total for w in weights]


def fused(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """Add ``language``, ``confidence`` and ``text_language`` to rows with ``likelihood``,
    ``declared``, ``suffix``, ``host`` and ``site``; any of these may be null.

    ``confidence`` is the probability of the best language over all evidence.
    """
    ks = range(len(languages))
    top = F.array_max("likelihood")
    rows = evidence.withColumn("_p", F.transform("likelihood", lambda x: F.exp(x - top)))
    rows = saved(rows.withColumn("_p", F.transform(
        "_p", lambda x: x / F.aggregate("_p", F.lit(0.0), lambda a, b: a + b))), "evidence")
    sums = [F.sum(F.col("_p")[k]).alias(f"n{k}") for k in ks]
    everywhere = F.broadcast(rows.agg(*sums).select(F.array(*_shares(
        [F.coalesce(f"n{k}", F.lit(0.0)) + 1 for k in ks])).alias("all_p")))

    def trust(name: str) -> DataFrame:
        """How likely each value of ``name`` is under every language, relative to its share."""
        by_value = rows.filter(F.col(name).isNotNull()).groupBy(name).agg(*sums).join(everywhere)
        share = _shares([F.col(f"n{k}") + SMOOTHING * F.col("all_p")[k] for k in ks])
        return by_value.select(F.col(name).alias(f"_{name}"), F.array(
            *[F.log(share[k] / F.col("all_p")[k]) for k in ks]).alias(f"{name}_says"))

    hosts = rows.groupBy("site", "host").agg(*sums)
    sites = hosts.groupBy("site").agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in ks]).join(everywhere) \
        .select(F.col("site").alias("_site"), F.array(*_shares(
            [F.col(f"n{k}") + SMOOTHING * F.col("all_p")[k] for k in ks])).alias("site_p"))
    priors = hosts.join(sites, F.col("site").eqNullSafe(F.col("_site"))).select(
        F.col("_site"), F.col("host").alias("_host"), F.array(*[F.log(s) for s in _shares(
            [F.col(f"n{k}") + SMOOTHING * F.col("site_p")[k] for k in ks])]).alias("prior"))

    joined = (rows.join(priors, F.col("site").eqNullSafe(F.col("_site"))
                        & F.col("host").eqNullSafe(F.col("_host")))
              .join(trust("declared"), F.col("declared") == F.col("_declared"), "left")
              .join(trust("suffix"), F.col("suffix") == F.col("_suffix"), "left"))
    score = [F.col("likelihood")[k] + F.col("prior")[k] + F.coalesce(F.col("declared_says")[k], F.lit(0.0))
             + F.coalesce(F.col("suffix_says")[k], F.lit(0.0)) for k in ks]
    names = F.array(*map(F.lit, languages))
    scores = joined.withColumn("_score", F.array(*score)).withColumn("_best", F.array_max("_score"))
    return scores.select(
        *[c for c in evidence.columns if c != "likelihood"],
        names[(F.array_position("_score", F.col("_best")) - 1).cast("int")].alias("language"),
        (1 / F.aggregate(F.transform("_score", lambda x: F.exp(x - F.col("_best"))), F.lit(0.0),
                         lambda a, b: a + b)).alias("confidence"),
        F.when(F.col("letters") > 0, names[(F.array_position("likelihood", F.array_max("likelihood"))
                                            - 1).cast("int")]).alias("text_language"))


def identify(texts: DataFrame, model: LetterModel) -> DataFrame:
    """The language of every row of ``text, declared, suffix, host, site`` and any keys.

    Adds ``letters, language, confidence, text_language, accepted``. A text is accepted if it has
    letters, one language explains all evidence with a probability of ``ACCEPTED``, and the text
    is about as likely in that language as others are; so unknown languages and random letters
    are not. Null text counts as empty. A model that knows no language, for want of labelled
    texts, judges nothing: ``language`` and ``accepted`` are null. Repeated rows each get their
    result; an empty table gives no rows.
    """
    if not model.languages:
        return texts.drop("text").withColumns({c: F.lit(None).cast(t) for c, t in (
            ("letters", "long"), ("language", "string"), ("confidence", "double"),
            ("text_language", "string"), ("accepted", "boolean"))})
    found = fused(text_evidence(texts, model), model.languages)
    names = F.array(*map(F.lit, model.languages))
    fits = F.col("fits")[(F.array_position(names, F.col("language")) - 1).cast("int")]
    return found.withColumn("accepted", (F.col("letters") > 0) & (F.col("confidence") >= ACCEPTED)
                            & fits).drop("fits")


def from_documents(docs: DataFrame) -> DataFrame:
    """Documents as evidence: their catalogued language is declared, their source is the host."""
    return docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text",
                       F.lower(F.substring("lang", 1, 2)).alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"),
                       F.lit(None).cast("string").alias("site"))


def from_pages(pages: DataFrame) -> DataFrame:
    """Web pages as evidence: visible text, ``<html lang>``, and the parts of the address."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", 1)
    return pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id", visible.alias("text"),
                        F.when(declared != "", F.lower(declared)).alias("declared"),
                        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"),
                        F.substring_index(host, ".", -2).alias("site"))


def recognised(docs: DataFrame, model: LetterModel) -> DataFrame:
    """The rows of ``docs`` whose language is not rejected, with all their columns.

    The rejected rows are few; they are saved as keys and taken out.
    """
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")), "lang", "source")
    rejected = saved(identify(from_documents(docs.withColumn("doc_id", key)), model)
                     .filter("NOT accepted").select(F.col("doc_id").alias("_key")).distinct(),
                     "rejected")
    return docs.withColumn("_own", key).join(rejected, F.col("_own") == F.col("_key"), "left_anti") \
               .drop("_own")
