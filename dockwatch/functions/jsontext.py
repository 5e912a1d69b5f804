"""Parsing of landed JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A string of standard JSON. No part of it is tried twice, so long strings cost no more than their length.
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one standard JSON value, repeated names included.

    The parser stops at the end of the first value it is given. So the text is read once as the
    element of a list and once as the member of an object: whatever could follow a value in one
    of them is an error in the other. The parser also takes strings in single quotes or with line
    breaks, which are not standard: without its standard strings, the text may hold no quote.
    """
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    member = F.json_array_length(F.concat(F.lit('[{"":'), text, F.lit("}]")))
    rest = F.regexp_replace(text, _STRING, "")
    return element.isNotNull() & member.isNotNull() & ~rest.rlike("[\"']")


def with_body(fetches: DataFrame, schema: str, verbatim: Sequence[str] = ()) -> DataFrame:
    """Add ``_valid`` and ``_body``, the payload parsed by ``schema`` (NULL if it is not JSON).

    The generator keeps the planner from copying the parse into every use of the body.
    Numbers in the text fields named in ``verbatim`` are quoted first, so ``7.70`` stays
    ``7.70``; the parser would write it anew as ``7.7``.
    """
    text = F.col("payload")
    if verbatim:
        number = r'("(?:%s)"\s*:\s*)(-?\d[\d.eE+-]*)' % "|".join(verbatim)
        text = F.regexp_replace(text, number, '$1"$2"')
    parsed = F.struct(is_json(F.col("payload")).alias("valid"),
                      F.from_json(text, schema).alias("body"))
    return (fetches.select("*", F.explode(F.array(parsed)).alias("_parsed"))
            .withColumn("_valid", F.col("_parsed.valid"))
            .withColumn("_body", F.when(F.col("_parsed.valid"), F.col("_parsed.body")))
            .drop("_parsed"))
