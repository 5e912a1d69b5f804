"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens of both tokenizers are laid over the bytes of a text. Where a token of either ends at
the same byte, the text can be cut, so the tokens between two such cuts form a group: the
smallest stretch that both tokenizers spell out whole. The ends are found by galloping
through the longer list of ends, driven by the shorter one.

A pair of tokens that end together is a link. Counted over a whole corpus, links tell which
token of one vocabulary usually stands for a token of the other, for instance to carry
embeddings or scores from one model to another.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.common import saved

CACHED_CHUNKS = 500_000  # chunks of text whose tokens a worker remembers
# How byte-level BPE vocabularies split text before merging.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")
# Ends only before a space behind a visible character: neither tokenizer joins across that.
CHUNK = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+\Z")

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "links array<struct<pair: long, times: long>>")


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B) that puts a space before its text.

    ``a_json`` is the file of a byte-level BPE whose ids rise in the order of its merges.
    """

    def __init__(self, a_json: str, b_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = printable_bytes()
        vocabulary = json.loads(a_json)["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()}
        self.a = Encoding("a", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.a_lengths = np.array([len(x) for x in self.a_bytes])
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        self.words = [f"{i}{mark}" for ids, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                      for mark in marks for i in range(len(ids))]
        self.a_ids: dict[str, bytes] = {}
        self.b_ids: dict[str, bytes] = {}
        self.changed: set[str] = set()  # chunks whose bytes a tokenizer doesn't keep

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of ``chunks``, each with its leading space."""
        for chunk, b in zip(chunks, self.b.encode([c[1:] for c in chunks], num_threads=1)):
            a, raw = self.a.encode_ordinary(chunk), chunk.encode()
            self.a_ids[chunk], self.b_ids[chunk] = array("I", a).tobytes(), array("I", b).tobytes()
            if b"".join(map(self.a_bytes.__getitem__, a)) != raw \
                    or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
                self.changed.add(chunk)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and ``text`` by A and by B; none where either doesn't keep its bytes."""
        chunks = CHUNK.findall(" " + text) if text else []
        new = {c for c in chunks if c not in self.a_ids}
        if len(self.a_ids) + len(new) > CACHED_CHUNKS:
            for known in (self.a_ids, self.b_ids, self.changed):
                known.clear()
            new = set(chunks)
        if new:
            self.learn(list(new))
        if not self.changed.isdisjoint(chunks):
            chunks = []
        return tuple(np.frombuffer(b"".join(map(ids.__getitem__, chunks)), np.uint32)
                     for ids in (self.a_ids, self.b_ids))

    def spelled(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2``; ``i`` and ``j`` are the last tokens of each."""
        a_sizes, b_sizes = np.diff(i, prepend=-1), np.diff(j, prepend=-1)
        codes = np.empty(len(a) + len(b), np.int64)
        a_codes, b_codes = a.astype(np.int64), b + np.int64(2 * len(self.a_bytes))
        a_codes[i] += len(self.a_bytes)
        b_codes[j] += len(self.b_bytes)
        codes[np.arange(len(a)) + np.repeat(j + 1 - b_sizes, a_sizes)] = a_codes
        codes[np.arange(len(b)) + np.repeat(i + 1, b_sizes)] = b_codes
        return "".join(map(self.words.__getitem__, codes.tolist()))[:-1]


@functools.lru_cache(maxsize=1)
def tokenizer_pair(a_json: str, b_model: bytes) -> TokenizerPair:
    return TokenizerPair(a_json, b_model)


def common_values(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places of the values that two strictly rising lists share.

    Each value of the shorter list is sought in the longer one from where the last search
    ended: in steps that double until they pass it, then by halving within the last step.
    """
    if len(a) > len(b):
        j, i = common_values(b, a)
        return i, j
    in_a, in_b, at, size = [], [], 0, len(b)
    for place, value in enumerate(a):
        if at == size:
            break
        if b[at] < value:
            step, end = 1, at
            while end < size and b[end] < value:
                at = end + 1
                end += step
                step += step
            at = bisect_left(b, value, at, min(end, size))
            if at == size:
                break
        if b[at] == value:
            in_a.append(place)
            in_b.append(at)
            at += 1
    return in_a, in_b


def aligned(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Tokens, groups and links of every row of ``doc_id, text`` (see ``ALIGNED``).

    ``pair`` is the A id times the size of B's vocabulary plus the B id; ``times`` says how
    often the text links it. A null or empty text, or one whose bytes a tokenizer changes,
    has no tokens and an empty ``groups_sha256``. ``row`` tells repeated rows apart.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_json, b_model)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            figures, codes, times, ends = [], [], [], [0]
            for text in batch["text"]:
                a, b = pair.encode(text.as_py())
                i, j = map(np.array, common_values(pair.a_lengths[a].cumsum().tolist(),
                                                   pair.b_lengths[b].cumsum().tolist()))
                digest = ""
                if len(i):
                    digest = hashlib.sha256(pair.spelled(a, b, i, j).encode()).hexdigest()
                    links, seen = np.unique(a[i].astype(np.int64) * len(pair.b_bytes) + b[j],
                                            return_counts=True)
                    codes.append(links)
                    times.append(seen)
                    ends.append(ends[-1] + len(links))
                else:
                    ends.append(ends[-1])
                figures.append((len(a), len(b), len(i), digest))
            if not figures:
                continue
            links = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (codes, times)],
                ["pair", "times"])
            n_a, n_b, groups, digests = zip(*figures)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(first, first + len(figures))), batch["doc_id"].cast(pa.int64()),
                 pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.int64()),
                 pa.array(digests), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
            first += len(figures)

    return docs.select("doc_id", "text").mapInArrow(rows, ALIGNED)


def pair_counts(alignments: DataFrame, b_size: int) -> DataFrame:
    """How many links of the corpus hold each pair: ``a_id, b_id, pair, count, is_best``.

    ``is_best`` marks the pairs that a B id is linked by most often. Of two tokens that end
    together one ends with the other, so the vocabularies alone bound the number of pairs,
    whatever the size of the corpus.
    """
    counts = (alignments.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("count"))
              .withColumn("b_id", F.col("pair") % b_size))
    return counts.select(
        F.expr(f"pair div {b_size}").alias("a_id"), "b_id", "pair", "count",
        (F.col("count") == F.max("count").over(Window.partitionBy("b_id"))).alias("is_best"))


def report(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Per document: its tokens, groups and links, and how common its links are in the corpus.

    ``n_best`` counts the links that are the most frequent ones of their B id, ties included;
    ``count_sum`` adds up the corpus counts of all links. Documents without tokens have zeros.
    Repeated rows each get their result; an empty table gives no rows.
    """
    rows = saved(aligned(docs, a_json, b_model), "aligned")
    counts = pair_counts(rows, len(tokenizer_pair(a_json, b_model).b_bytes))
    own = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    links = rows.select("row", *own, F.explode_outer("links").alias("link")) \
        .select("row", *own, "link.pair", "link.times")
    zero = F.lit(0).cast("long")
    return (links.join(F.broadcast(counts.select("pair", "count", "is_best")), "pair", "left")
            .groupBy("row", *own).agg(
                F.coalesce(F.sum("times"), zero).alias("n_links"),
                F.coalesce(F.sum(F.when(F.col("is_best"), F.col("times"))), zero).alias("n_best"),
                F.coalesce(F.sum(F.col("times") * F.col("count")), zero).alias("count_sum"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                    "groups_sha256"))
