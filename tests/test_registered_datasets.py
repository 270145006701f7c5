"""Datasets opened by their registration, and notebook files found by their path."""

import pytest
from pyspark.sql import functions as F

from datacollab.sources import notebooks, registered
from helpers import rows

REGISTRY = "name string, location string, format string, schema string"
ROWS = [("A ", 1), ("", None), (None, 3), ("é \r\n🙂", 4), ("A ", 1), (None, None)]


@pytest.mark.parametrize("data", [ROWS, [(None, None)] * 2, []])
def test_copies_in_all_formats_give_equal_rows(spark, tmp_folder, data):
    table = spark.createDataFrame(data, "user string, ranking int")
    for format, source in (("parquet", "parquet"), ("json", "json"), ("avro", registered.AVRO_CLASS)):
        name, location = f"owner_{len(data)}.{format}_rows", f"{tmp_folder}/{format}"
        table.write.format(source).save(location)
        registry = spark.createDataFrame([(name, location, format, "user:string, ranking:int"), ("other.t", "/x", "json", "a:int")], REGISTRY)
        opened = registered.open_registered(spark, registry, name)
        assert opened.schema.simpleString() == "struct<user:string,ranking:int>"
        assert rows(opened) == rows(table) == rows(spark.sql(f"SELECT * FROM {name}"))


def test_refusals(spark):
    registry = spark.createDataFrame([("a.t", "/x", "csv", "a:int"), ("a.u", "/x", "json", "a:int"), ("a.u", "/y", "json", "a:int")], REGISTRY)
    with pytest.raises(ValueError, match="not 'csv'"):
        registered.open_registered(spark, registry, "a.t")
    with pytest.raises(LookupError, match="more than once"):
        registered.open_registered(spark, registry, "a.u")
    with pytest.raises(LookupError, match="nowhere"):
        registered.open_registered(spark, registry, "A.t")


def test_schema_texts():
    text = "user:string, price:decimal(10, 2), at:struct<a:int,b:map<string, array<int>>>, first name:double, ü`x:date"
    parsed = registered.parse_schema_text(text)
    assert parsed.names == ["user", "price", "at", "first name", "ü`x"]
    assert parsed.simpleString() == "struct<user:string,price:decimal(10,2),at:struct<a:int,b:map<string,array<int>>>,first name:double,ü`x:date>"
    assert parsed.fields[2].dataType.fieldNames() == ["a", "b"]
    with pytest.raises(ValueError):
        registered.parse_schema_text("user")


PATHS = ["/Users/a@x.test/My notebook", "/a+b/100%/%2F", "/_hidden/.dot/..", "/a", "/a/b", "/a/b/", "//double", "no slash", "/x.py", "/x.file",
         "/x.PYTHON", "/x.notebook", "/time 12:30?*[1]{2}", "/ünï/🙂", "/back\\slash", "/line\nend"]


def test_files_map_back_to_their_paths(spark, tmp_folder):
    objects = [(p, "NOTEBOOK", language, f"{p}\r\n\ttext ﻿") for p, language in zip(PATHS, ["PYTHON", None, "SQL", "R"] * 4)]
    objects += [(p + "~", "FILE", None, p) for p in PATHS] + [("/empty", "NOTEBOOK", "SQL", None), ("/empty2", "FILE", None, "")]
    table = spark.createDataFrame(objects + [("/dir", "DIRECTORY", None, None), ("/lib", "LIBRARY", None, "x")],
                                  "path string, object_type string, language string, content string")
    notebooks.write_notebook_files(table, f"{tmp_folder}/ws").collect()
    got = notebooks.scan_code_sources(spark, f"{tmp_folder}/ws")
    assert rows(got) == rows(table.where(F.col("object_type").isin("NOTEBOOK", "FILE")).fillna("", ["content"]))
