"""Packing of tokenised documents into training sequences of even attention cost.

Attention over a piece of n tokens costs a linear and a quadratic part. Documents are
packed window by window inside each task: whole sequences are cut off long documents, and
the remainders go, longest first, to the cheapest sequence that still has room. Only when
no sequence has room is a remainder cut, so almost nothing is padded and no row is shuffled.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 1024 * SEQUENCE_TOKENS  # tokens packed together; more need more memory
END_OF_DOCUMENT = 1
QUADRATIC = 1 / 4096  # cost of a piece of n tokens: n + QUADRATIC * n * n
CACHED_CHARS = 3_000_000  # of chunks a worker knows; about 10 bytes each, for two generations
ENTRY_CHARS = 8           # what a chunk counts besides its own characters
MARKS = ".,;:!?*$%&#)"        # behind a word; the tokenizer splits them off as a run of their own

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@functools.lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never joins across it, nor letters with the marks
    behind them. So a text's ids are those of its chunks between spaces and line ends, most
    of which recur and are looked up; a worker keeps what it knows for its next task. When that
    reaches ``CACHED_CHARS``, chunks not met again before the next time are forgotten, so memory
    stays bounded however many or long the chunks of a corpus are.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    known: dict[str, bytes] = {"": b""}
    older: dict[str, bytes] = {}
    size = 0

    def learn(chunk: str) -> bytes:
        word = chunk.rstrip(MARKS)
        if word != chunk and word[-1:].lower().isalnum():
            return look_up(word) + look_up(chunk[len(word):])
        if chunk.isascii() and chunk.isalpha():  # stays one unit, so the model can take it at once
            ids = [t.id for t in model.tokenize(chunk if chunk.islower() else normal(chunk))]
        else:
            ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def look_up(chunk: str) -> bytes:
        nonlocal size
        ids = known.get(chunk)
        if ids is None:
            ids = older.get(chunk)
            known[chunk] = ids = learn(chunk) if ids is None else ids
            size += len(chunk) + ENTRY_CHARS
        return ids

    def encode(text: str) -> bytes:
        nonlocal known, older, size
        if size > CACHED_CHARS:
            known, older, size = {"": b""}, known, 0
        chunks = text.replace("\n", " ").split(" ")
        for chunk in set(chunks).difference(known):
            look_up(chunk)
        return b"".join(map(known.__getitem__, chunks))

    return encode


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS
           ) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of the given lengths.

    Sequences are numbered from 0; all but one are full.
    """
    pieces, rest, used = [], [], 0
    for d, n in enumerate(lengths):
        for start in range(0, n - n % capacity, capacity):
            pieces.append((d, start, capacity, used, 0))
            used += 1
        if n % capacity:
            rest.append((n % capacity, d))
    open_count = -(-sum(n for n, _ in rest) // capacity)
    room, cost = np.full(open_count, capacity), np.zeros(open_count)
    for n, d in sorted(rest, key=lambda x: (-x[0], x[1])):
        at = lengths[d] - n
        while n:
            fits = room >= n
            s = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(room.argmax())
            part = min(n, int(room[s]))
            pieces.append((d, at, part, used + s, capacity - int(room[s])))
            room[s] -= part
            cost[s] += part + QUADRATIC * part * part
            at, n = at + part, n - part
    return pieces


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
         window: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document (see ``PIECES``); reads ``doc_id`` and ``text``.

    A document is its token ids and an end mark; a null or empty text is the end mark alone.
    ``sequence_id`` is unique over all tasks and stays the same when a task is run again.
    Repeated rows are packed as documents of their own; an empty table gives no rows.
    """
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_encoder(tokenizer_json)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 32
        ids: list[bytes] = []
        names: list[int | None] = []
        tokens = 0

        def close() -> pa.RecordBatch:
            nonlocal first, tokens
            rows = [(names[d], start, n, zlib.crc32(memoryview(ids[d])[4 * start:4 * (start + n)]),
                     len(ids[d]) // 4, first + s, offset)
                    for d, start, n, s, offset in assign([len(x) // 4 for x in ids], capacity)]
            first = max(r[5] for r in rows) + 1
            ids.clear()
            names.clear()
            tokens = 0
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                names.append(name)
                ids.append(encode(text.as_py() or "") + end)
                tokens += len(ids[-1]) // 4
                if tokens >= window:
                    yield close()
        if ids:
            yield close()

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)
