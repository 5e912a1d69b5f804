"""Mixing of sources to target weights with hash thresholds.

Words are summed by source and hash bucket. The running sums show in which bucket each
source reaches its budget; only that bucket is split further. A document is taken when its
hash lies below the threshold of its source, so nothing is sorted and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockwatch.llm.common import WORDS, numbered, saved

LEVEL_BITS = 12  # buckets per level: 4096 sums per source
LEVELS = 3       # thresholds are exact to one part in 2 ** 36 of a source
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)


def _place() -> Column:
    """A document's hash in ``LEVEL_BITS * LEVELS`` bits."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.coalesce("text", F.lit(""))),
                                64 - LEVEL_BITS * LEVELS)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, place`` per document; ``size`` counts its words."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORDS)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), _place().alias("place"))


def targets(sources: DataFrame) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    ``sources`` holds ``source, source_size``. In code point order, null last, the sources
    weigh 1, 2, 3, 1, ... and share the sum of all sizes. No target exceeds three times its
    source; what is cut off is shared again by weight until no target is above.
    """
    weigh = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                         (F.col("row_no") % len(WEIGHTS) + 1).cast("int"))
    ranked = saved(numbered(sources, F.asc_nulls_last("source"), purpose="sources")
                   .select("source", "source_size", weigh.alias("weight"),
                           (F.col("source_size") * MOST_REPEATS).alias("most")), "weights")
    level, total = 0.0, ranked.agg(F.sum("source_size")).first()[0] or 0
    while True:  # each pass fixes further sources at their most; the words per weight only rise
        above = F.col("most") <= F.col("weight") * F.lit(level)
        fixed, open_weight = ranked.agg(
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0))).first()
        share = (total - fixed) / open_weight if open_weight else level
        if share <= level:
            break
        level = share
    return ranked.select("source", "source_size", F.least(
        F.col("most").cast("double"), F.col("weight") * F.lit(float(level))).alias("target"))


def thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """``source, repeats, threshold, filler``: every document is taken ``repeats`` times, and
    once more if its ``place`` is below ``threshold`` or is ``filler``.

    The filler is the further document whose size best fits what remains of the budget."""
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    cuts = wanted.select("source", whole.alias("repeats"),
                         (F.col("target") - whole * F.col("source_size")).alias("budget"),
                         F.lit(0).cast("long").alias("threshold"))
    for level in range(LEVELS):
        below = LEVEL_BITS * (LEVELS - 1 - level)
        cuts_of = cuts.select(F.col("source").alias("_source"), "repeats", "budget", "threshold")
        inside = F.shiftright("place", below + LEVEL_BITS) \
            == F.shiftright("threshold", below + LEVEL_BITS)
        sums = (sized.join(cuts_of, F.col("source").eqNullSafe(F.col("_source")) & inside)
                .groupBy("source", F.shiftright("place", below).alias("bucket"))
                .agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        reached = (sums.withColumn("upto", running)
                   .join(cuts_of, F.col("source").eqNullSafe(F.col("_source")))
                   .groupBy("source").agg(
                       F.max(F.when(F.col("upto") <= F.col("budget"), F.col("upto"))).alias("spent"),
                       F.min(F.when(F.col("upto") > F.col("budget"), F.col("bucket")))
                       .alias("edge"), F.max("bucket").alias("last")))
        next_cut = F.coalesce(F.col("edge"), F.col("last") + 1)
        left = F.col("budget") - F.coalesce("spent", F.lit(0))
        cuts = saved(cuts_of.join(reached, F.col("source").eqNullSafe(F.col("_source")), "left")
                     .select(F.col("_source").alias("source"), "repeats", left.alias("budget"),
                             F.coalesce(F.shiftleft(next_cut, below), "threshold")
                             .alias("threshold")), "thresholds")
    cuts = cuts.withColumnRenamed("source", "_source")
    misfit = F.abs(F.col("size") - F.col("budget"))
    filler = (sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
              .filter((F.col("place") >= F.col("threshold")) & (misfit < F.col("budget")))
              .groupBy("source").agg(F.min(F.struct(misfit, "place"))["place"].alias("filler")))
    return (cuts.join(filler, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("_source").alias("source"), "repeats", "threshold", "filler"))


def mix(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``taken`` counts the words the mix takes from the document, repeats included: 0 to 3
    times its size. A null text has size 0; a null source is a source of its own. Rows
    repeated in every column share one hash and are taken alike. An empty table gives no rows.
    """
    sized = saved(measured(docs), "sizes")
    wanted = saved(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))),
                   "targets")
    plan = saved(wanted.join(thresholds(sized, wanted).withColumnRenamed("source", "_source"),
                             F.col("source").eqNullSafe(F.col("_source"))).drop("source"), "plan")
    extra = ((F.col("place") < F.col("threshold"))
             | F.col("place").eqNullSafe(F.col("filler"))).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("repeats") + extra)).alias("taken"),
                    "source", "place", (F.col("repeats") + extra).alias("times")))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    plan = mix(docs).select(F.col("doc_id").alias("_id"), F.col("place").alias("_place"),
                            F.col("times").alias("_times")).dropDuplicates(["_id", "_place"])
    return (docs.withColumn("_own", _place())
            .join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_place")))
            .filter("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
            .select(*docs.columns))
