"""JSON checks against Python's parser (NaN and Infinity refused)."""

import json

from pyspark.sql import functions as F

from datacollab.functions import json as J
from sequential_model import parse_json

CASES = [
    "{}", "[]", "1", "null", '"x"', '{"a":1,"a":2}', "", None, "{'a':1}", '{"a":1,}', '{"a":1} x', "{}{}",
    "1,2", "{}] x", "NaN", "Infinity", "-Infinity", ' {"a": {"b":[1,2]}, "c":null} ', '"\\u00e9"', "[1,]",
    "  ", '{"a":1}]', "1]", "tru", "true", "01", "1e5", '{"k":"v"}\n', '"unterminated', '{"a":NaN}',
]


def test_validity_matches_python(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "s string")
    got = {r["s"]: (r["v"], r["o"], r["t"]) for r in df.select(
        "s", J.is_valid_json("s").alias("v"), J.is_json_object("s").alias("o"), J.is_json_string("s").alias("t")
    ).collect()}
    for c in CASES:
        ok, val = parse_json(c)
        assert got[c] == (ok, ok and isinstance(val, dict), ok and isinstance(val, str)), c


def test_string_decoding_and_encoding(spark):
    df = spark.createDataFrame([('""',), ('"ok"',), ('"a\\"b"',), ("x",), (None,), ("1",)], "s string")
    got = [r[0] for r in df.select(J.decode_json_string("s")).collect()]
    assert got == ["", "ok", 'a"b', None, None, None]
    enc = spark.createDataFrame([('he said "hi"\\',)], "s string").select(J.encode_json_string("s")).first()[0]
    assert json.loads(enc) == 'he said "hi"\\'


def test_object_map_keeps_last_duplicate_and_json_text(spark):
    df = spark.createDataFrame([('{"a":1,"a":"two","n":null,"o":{"x":[1, 2]}}',)], "s string")
    m = df.select(J.object_as_map("s")).first()[0]
    assert m["a"] == "two" and m["n"] is None and json.loads(m["o"]) == {"x": [1, 2]}
    out = df.select(J.object_string_field(F.lit('{"output":"/o","output":"/p"}'), "output")).first()[0]
    assert out == "/p"
    assert df.select(J.object_string_field(F.lit('{"output":1}'), "output")).first()[0] is None
