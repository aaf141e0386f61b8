"""Parsers of raw CSV lines and review documents, on made-up lines and documents."""

from __future__ import annotations

from plantilla.schemas import CSV_LINES, RAW_DOCUMENTS
from plantilla.sources.csv_lines import malformed_lines, parse_employee_lines
from plantilla.sources.documents import conform_documents, malformed_documents

HEADER = "nombre,email,departamento,puesto,sueldo,antigüedad"


def _lines(spark, texts):
    rows = [("f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CSV_LINES)


def test_csv_lines_rules(spark):
    # Made-up employee lines covering header, BOM, CR, quoting and bad counts.
    texts = [
        "﻿" + HEADER + "\r",
        "Ana Ruiz,ana@x,IT,Dev,30000,2\r",
        "",
        '"Ruiz, Ana",ana2@x,IT,Dev,30000,2',
        '"Say ""hi""",a3@x,,Dev, 300 ,""',
        "x,y,z,w\r",
        "a,b,c,d,e,f,g",
        HEADER,
        '"abc"def,e@x,IT,Dev,1,2',
        "a,b,c,d,e,f\r\r",
    ]
    df = _lines(spark, texts)
    got = {r.linea: r for r in parse_employee_lines(df).collect()}
    assert sorted(got) == [2, 4, 5, 9, 10]
    assert got[2].antiguedad == "2" and got[2].nombre == "Ana Ruiz"
    assert got[4].nombre == "Ruiz, Ana"
    assert got[5].nombre == 'Say "hi"' and got[5].departamento is None and got[5].sueldo == " 300 " and got[5].antiguedad == ""
    assert got[9].nombre == '"abc"def'
    assert got[10].antiguedad == "f\r"
    bad = {r.linea: (r.texto, r.n_fields) for r in malformed_lines(df).collect()}
    assert bad == {6: ("x,y,z,w\r", 4), 7: ("a,b,c,d,e,f,g", 7)}


def test_bom_only_on_first_line(spark):
    df = _lines(spark, ["a,b,c,d,e,f", "﻿a,b,c,d,e,f"])
    got = {r.linea: r.nombre for r in parse_employee_lines(df).collect()}
    assert got == {1: "a", 2: "﻿a"}


def test_documents_conform_and_quarantine(spark):
    # Made-up review documents: escaped text, numbers, objects, nesting and a cut-off one.
    docs = [
        ("1", '{"_id": {"$oid": "1"}, "email": "caf\\u00e9@x", "rendimiento": 3, "fecha_ultima_evaluacion": {"$date": "2025-03-04T00:00:00Z"}}'),
        ("2", '{\n  "empleado": {"email": "n@x"},\n  "rendimiento": null,\n  "etiquetas": ["a", "b"]\n}'),
        ("3", '{"email": "x@x", "rendim'),
        ("4", '{"email": "y@x", "feedback_ultimo_mes": "Bien 🙂.\\nSigue"}'),
    ]
    df = spark.createDataFrame(docs, RAW_DOCUMENTS)
    got = {r._id: r for r in conform_documents(df).collect()}
    assert sorted(got) == ["1", "2", "4"]
    assert got["1"].email == "café@x" and got["1"].rendimiento == "3"
    assert got["1"].fecha_ultima_evaluacion == '{"$date":"2025-03-04T00:00:00Z"}'
    assert got["2"].email is None and got["2"].rendimiento is None
    assert got["4"].feedback_ultimo_mes == "Bien 🙂.\nSigue"
    assert [r._id for r in malformed_documents(df).collect()] == ["3"]


def test_document_validity_is_strict(spark):
    # Made-up documents: trailing content, non-object values and broken ones.
    docs = [
        ("1", '{"email": "a@x"} x'),
        ("2", '{"email": "a@x"}{"email": "b@x"}'),
        ("3", "null"),
        ("4", "[1, 2]"),
        ("5", '  {"email": "c@x"}\n'),
        ("6", '{"email": NaN}'),
        ("7", ""),
        ("8", '{"email": "d@x",}'),
    ]
    df = spark.createDataFrame(docs, RAW_DOCUMENTS)
    good = {r._id: r.email for r in conform_documents(df).collect()}
    assert good == {"3": None, "4": None, "5": "c@x"}
    assert sorted(r._id for r in malformed_documents(df).collect()) == ["1", "2", "6", "7", "8"]


def test_long_quoted_fields_parse(spark):
    # Made-up records: a very long name, and one of doubled quotes only.
    names = ["x, " * 100_000, '"' * 50_000]
    lines = [("f.csv", i + 2, '"' + n.replace('"', '""') + '",a@x,IT,Dev,1,2') for i, n in enumerate(names)]
    found = parse_employee_lines(spark.createDataFrame(lines, CSV_LINES)).collect()
    assert [r.nombre for r in sorted(found, key=lambda r: r.linea)] == names
