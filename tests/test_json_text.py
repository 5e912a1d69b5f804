"""What counts as exactly one JSON value, and what the feed queries make of it."""

from __future__ import annotations

import pytest

from dockwatch.functions.jsontext import is_json

# Deliberately broken text, made up for the test.
BROKEN = ["", " ", '{"a":1}]', '{"a":1}] junk', '{"a":1}],[2', '{"a":1}}', "1}", "1]", "1,2", '"a":1', '1,"x":2',
          "null,null", "{'a':1}", '{"a":NaN}', "Infinity", '{"a":1} x', '{"a":[1,2}', '{"a":1', '{"a":01}', "{a:1}",
          '{"a":1,}', "[1,]", '"a\nb"', '{"a":"\\x"}', "1 // c", "+1", '{"a":1}]}', None]
WHOLE = ['{"a":1}', ' {"a":1} \r\n', '{"a":1,"a":2}', "1", '"x"', "null", "[]", "{}", "true", '"]}"', "-0.5e3",
         '{"a":{"b":[{"c":"\\u00e9 ]}"}]}}', '{"":1}', "12345678901234567890123456789012345678901234567890"]


def test_only_one_whole_value_is_json(spark):
    rows = spark.createDataFrame([(t, i) for i, t in enumerate([*BROKEN, *WHOLE])], "t string, i int")
    assert [r.i for r in rows.where(is_json(rows.t)).orderBy("i").collect()] \
        == list(range(len(BROKEN), len(BROKEN) + len(WHOLE)))
