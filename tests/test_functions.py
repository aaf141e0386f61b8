"""Column functions on hand-built values, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantilla.functions import band, is_blank, is_not_blank, lenient_int, loose_key

LENIENT = {
    "12": 12,
    " 12 ": 12,
    "12.7": 12,
    "12.": 12,
    ".5": 0,
    ".": 0,
    "-.": 0,
    "+.5": 0,
    "36.500": 36,
    "-1": -1,
    "+7": 7,
    "007": 7,
    "\t 4 \r\n": 4,
    "\x0b5\x0c": 5,
    "2147483647": 2147483647,
    "-2147483648": -2147483648,
    "2147483648": None,
    "99999999999": None,
    "abc": None,
    "": None,
    " ": None,
    "1e3": None,
    "1,000": None,
    "36500€": None,
    "N/D": None,
    "-": None,
    "1 2": None,
    "12\x01": None,
    "١٢": None,
    None: None,
}


def test_lenient_int_text(spark):
    df = spark.createDataFrame([(k,) for k in LENIENT], "s string")
    got = {r.s: r.v for r in df.select("s", lenient_int("s", T.StringType()).alias("v")).collect()}
    assert got == LENIENT


def test_lenient_int_numbers(spark):
    df = spark.createDataFrame([(12.7,), (-3.9,), (float("nan"),), (1e12,), (None,)], "d double")
    got = [r.v for r in df.select(lenient_int("d", T.DoubleType()).alias("v")).collect()]
    assert got == [12, -3, None, None, None]


def test_lenient_int_ignores_ansi_mode(spark):
    prev = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            df = spark.createDataFrame([("abc",), ("99999999999",), (" 30000 ",)], "s string")
            assert [r.v for r in df.select(lenient_int("s").alias("v")).collect()] == [None, None, 30000]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", prev)


def test_blank_keys_only_plain_spaces(spark):
    values = [None, "", " ", "   ", "\t", "\r", "\xa0", " a ", "a"]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = {r.k: (r.b, r.nb) for r in df.select("k", is_blank("k").alias("b"), is_not_blank("k").alias("nb")).collect()}
    assert got[None] == (True, None)
    assert got[""][0] and got[" "][0] and got["   "][0]
    for v in ["\t", "\r", "\xa0", " a ", "a"]:
        assert got[v] == (False, True), v


def test_band_edges_and_null(spark):
    df = spark.createDataFrame([(v,) for v in [29999, 30000, 45000, 45001, None]], "s int")
    assert [r.b for r in df.select(band("s").alias("b")).collect()] == ["Bajo", "Medio", "Medio", "Alto", "Alto"]
    kept = df.select(band("s", null_label=None).alias("b")).collect()
    assert kept[-1].b is None


def test_loose_key(spark):
    df = spark.createDataFrame([(" A@X.es\r\n",), ("a@x.es",), ("Ñ@x",), ("a b@x",)], "k string")
    assert [r.n for r in df.select(loose_key("k").alias("n")).collect()] == ["a@x.es", "a@x.es", "Ñ@x", "a b@x"]


def test_no_python_udf_in_functions(spark):
    df = spark.createDataFrame([("1",)], "s string").select(lenient_int("s"), band(F.lit(1)), loose_key("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
