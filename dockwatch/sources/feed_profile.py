"""Profile of the fields that station feeds really send, to notice a changed feed early."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.jsontext import is_json

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean",
              type(None): "null"}


def json_paths(text: str) -> Counter[tuple[str, str]]:
    """How often each path and JSON type occurs inside a payload, however deeply nested.

    A path joins member names by ``.``; ``[]`` stands for the elements of a list. Of equal names
    in one object the last counts.
    """
    found: Counter[tuple[str, str]] = Counter()
    stack: list[tuple[str | None, object]] = [(None, json.loads(text))]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            inside = [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            inside = [((path or "") + "[]", v) for v in value]
        else:
            continue
        found.update((p, JSON_TYPES[type(v)]) for p, v in inside)
        stack.extend(inside)
    return found


def feed_schema_profile(payloads: DataFrame) -> DataFrame:
    """Per network, path and JSON type: values, fetches and the first and last fetch that has it.

    Copies of a fetch count once; payloads that are not JSON are left out.
    """
    def profiled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["payload"]):
                found = json_paths(text.as_py())
                paths, types = zip(*found) if found else ((), ())
                own = [pa.repeat(batch[c][row], len(found)) for c in ("fetch_id", "network_id", "extracted_at")]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(paths, pa.string()), pa.array(types, pa.string()),
                     pa.array(list(found.values()), pa.int64())],
                    ["fetch_id", "network_id", "extracted_at", "path", "json_type", "n"])

    fields = (payloads.where(is_json(F.col("payload"))).select("fetch_id", "network_id", "extracted_at", "payload")
              .mapInArrow(profiled, "fetch_id long, network_id string, extracted_at timestamp, path string,"
                                    " json_type string, n long"))
    return (fields.dropDuplicates(["fetch_id", "path", "json_type"])
            .groupBy("network_id", "path", "json_type")
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("fetches"),
                 F.min("extracted_at").alias("first_seen"), F.max("extracted_at").alias("last_seen")))
