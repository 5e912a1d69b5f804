"""One-permutation MinHash fingerprints built from SQL functions alone.

Every five-word shingle is hashed once and the hash's top bits choose its bin; a bin keeps
its smallest hash. An empty bin borrows from the filled bin that comes first in its own
random order (optimal densification). A fingerprint packs the low eight bits of each bin;
comparing two of them corrects for bits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.common import numbered, one_per_key, saved

SHINGLE_WORDS = 5
BIN_BITS = 7           # 128 bins
BINS = 1 << BIN_BITS
CHANCE = 2.0 ** -8     # chance that eight bits of different hashes agree
LAST_ID = 2 ** 63 - 1  # documents without an id come after all others


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BIN_BITS)


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one shingle, an empty one none."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - SHINGLE_WORDS)
        return (F.when(F.size(h) >= SHINGLE_WORDS, F.transform(
                    starts, lambda i: F.xxhash64(*[h[i + k] for k in range(SHINGLE_WORDS)])))
                .when(F.size(h) > 0, F.array(F.xxhash64(h)))
                .otherwise(F.array().cast("array<bigint>")))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def fingerprint(text: Column) -> Column:
    """Sixteen longs that pack eight bits of each of the 128 bins; all zero for no words."""
    def smallest(s: Column) -> Column:
        return F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1))))

    def low_bits(filled: Column) -> Column:
        by_bin = _let(F.map_from_arrays(F.transform(filled, _bin), filled), lambda known: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)).cast("array<bigint>"),
            lambda b: F.coalesce(known[b], F.array_min(F.transform(
                filled, lambda x: F.struct(F.xxhash64(b, _bin(x)), x.alias("x"))))["x"])))
        return F.transform(by_bin, lambda x: F.coalesce(x, F.lit(0)).bitwiseAND(255))

    def packed(bits: Column) -> Column:
        def group(g: Column) -> Column:
            out = bits[g * 8]
            for k in range(1, 8):
                out = out.bitwiseOR(F.shiftleft(bits[g * 8 + k], 8 * k))
            return out
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), group)

    return _let(_let(_let(F.sort_array(shingle_hashes(text)), smallest), low_bits), packed)


def as_text(packed: Column) -> Column:
    """A packed fingerprint as 256 hexadecimal digits."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1."""
    def differing(x: Column) -> Column:  # bytes of x that are not zero
        for k in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(x.bitwiseAND(0x0101010101010101))

    unequal = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))),
                          F.lit(0), lambda n, d: n + d)
    return F.greatest(F.lit(0.0), (1 - unequal / BINS - CHANCE) / (1 - CHANCE))


def successors(docs: DataFrame) -> DataFrame:
    """Narrow rows ``id, h, copies, borrow, lend, to_id, to_h, next_id, next_h``.

    In descending order of ``doc_id`` every document borrows the start of the next one and
    lends its own start to the one before; the last is followed by the first.
    """
    keys = (keyed(docs).select("id", "h", F.length("body").cast("long").alias("n_chars"))
            .groupBy("id", "h", "n_chars").agg(F.count(F.lit(1)).alias("copies")))
    rows = saved(numbered(keys, F.when(F.col("id") == LAST_ID, 1).otherwise(0), F.desc("id"),
                          F.asc("h"), name="at"), "order")
    total = F.broadcast(rows.agg(F.count(F.lit(1)).alias("total")))
    place = rows.join(total).withColumn("borrow", F.expr("n_chars div 3"))
    after = place.select(F.expr("(at + total - 1) % total").alias("at"), F.col("id").alias("next_id"),
                         F.col("h").alias("next_h"))
    before = place.select(F.expr("(at + 1) % total").alias("at"), F.col("id").alias("to_id"),
                          F.col("h").alias("to_h"), F.col("borrow").alias("lend"))
    return place.drop("total").join(after, "at").join(before, "at").drop("at")


def keyed(docs: DataFrame) -> DataFrame:
    body = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
                       F.xxhash64(body).alias("h"), body.alias("body"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are.

    The edited text ends with the start of the next document in place of its own last third.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. Null counts as empty text. Rows that repeat ``doc_id`` and text count once in
    the order and each get their result; an empty table gives no rows.
    """
    links = saved(successors(docs), "links")
    texts = keyed(docs)
    lent = one_per_key(texts.join(links, ["id", "h"]), "copies", ["id", "h"]).select(
        F.col("to_id").alias("id"), F.col("to_h").alias("h"), F.expr("left(body, lend)").alias("tail"))
    edited = F.concat(F.expr("left(body, n_chars - borrow)"), F.col("tail"))
    prints = saved(texts.join(links, ["id", "h"]).join(lent, ["id", "h"]).select(
        "id", "h", "n_chars", "next_id", "next_h", fingerprint(F.col("body")).alias("own"),
        F.sha2(edited, 256).alias("edited_sha256"), fingerprint(edited).alias("edited")), "prints")
    following = prints.select(F.col("id").alias("next_id"), F.col("h").alias("next_h"),
                              F.col("own").alias("following")).dropDuplicates(["next_id", "next_h"])
    return prints.join(following, ["next_id", "next_h"]).select(
        F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"), "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
