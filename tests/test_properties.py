"""Property tests: Spark expressions against plain-Python statements of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantilla.functions import lenient_int
from plantilla.sources.csv_lines import split_fields


def split_reference(line: str) -> list[str | None]:
    """Fields of a line: wholly quoted fields unquoted, others as written."""
    out: list[str | None] = []
    i, n = 0, len(line)
    while True:
        value = None
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                value, i = "".join(buf), j + 1
        if value is None:
            j = line.find(",", i)
            j = n if j < 0 else j
            raw = line[i:j]
            value, i = (None if raw == "" else raw), j
        out.append(value)
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(None)
            return out


def lenient_reference(s: str | None) -> int | None:
    if s is None:
        return None
    t = s.strip(" \t\r\n\f\x0b")
    body = t[1:] if t[:1] in "+-" else t
    whole, dot, frac = body.partition(".")
    if not (whole.isascii() and frac.isascii()):
        return None
    if whole and whole.isdigit() and (not frac or frac.isdigit()):
        v = int(t.split(".")[0])
        return v if -(2**31) <= v < 2**31 else None
    if not whole and dot and (not frac or frac.isdigit()):
        return 0
    return None


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(alphabet='a,", ', max_size=12), min_size=1, max_size=40))
def test_csv_split_matches_reference(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("s")).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == split_reference(s), s


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+- \te,", max_size=14)), min_size=1, max_size=60))
def test_lenient_int_matches_reference(spark, values):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(values)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", lenient_int("s").alias("v")).collect()}
    for i, s in enumerate(values):
        assert got[i] == lenient_reference(s), repr(s)


def json_reference(text: str) -> bool:
    """Strict JSON: one value, nothing after it, no NaN or Infinity."""
    import json

    def refuse(name):
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=refuse)
        return True
    except ValueError:
        return False


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-1000, 1000) | st.text(alphabet="ab é\"\\", max_size=4),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(alphabet="ab", max_size=2), inner, max_size=3),
    max_leaves=6,
)


@SETTINGS
@given(
    st.lists(
        st.one_of(
            json_values.map(lambda v: __import__("json").dumps(v, ensure_ascii=False)),
            st.tuples(json_values, st.text(alphabet=' x,]}{"', max_size=3)).map(
                lambda t: __import__("json").dumps(t[0]) + t[1]
            ),
            st.text(alphabet="{}[]\":,01 a'", max_size=10),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_json_validity_matches_reference(spark, docs):
    from plantilla.sources.documents import is_one_json_value

    df = spark.createDataFrame([(i, s) for i, s in enumerate(docs)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", is_one_json_value(F.col("s")).alias("v")).collect()}
    for i, s in enumerate(docs):
        assert got[i] == json_reference(s), repr(s)
