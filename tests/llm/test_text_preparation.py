"""Token files, licenses, URL lists, mixing, quality and likelihood on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from plantilla.llm import text_likelihood
from plantilla.llm.boosted_trees import fit_trees
from plantilla.llm.huffman import Code, code_lengths
from plantilla.llm.license_rules import NAMES, license_rules
from plantilla.llm.license_scan import scan_licenses
from plantilla.llm.masked_network import Network
from plantilla.llm.mixing import mix_to_weights
from plantilla.llm.quality_model import quality_scores
from plantilla.llm.text_likelihood import learn_vocabulary, look_up_words, score_texts, train_network
from plantilla.llm.token_files import read_token_files, tokenizer_definition, write_token_files
from plantilla.llm.url_lists import apply_url_lists

ODD = [None, "", "  x \n\n y  ", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|> c", "a  <|endoftext|>\n", "日本 —  a", "it's 1,000", "word " * 3000]


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = tokenizer_definition(os.environ["TOKENIZER_DIR"])
    plain = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "t"), definition)
    start = 0
    for row in sorted(read_token_files(spark, str(tmp_path / "t")).collect()):
        want = [*plain.encode(ODD[9 - row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert row.start == start and np.frombuffer(row.ids, dtype="<u4").tolist() == want
        start += len(want)
    write_token_files(docs.limit(0), str(tmp_path / "e"), definition)
    assert read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_codes_are_complete_and_decode():
    for n in (1, 2, 3, 700, 40_000):
        counts = np.random.default_rng(n).zipf(1.2, n).clip(0, 10**9)
        lengths = code_lengths(counts)
        assert lengths.max() <= 16 and (n == 1 or (2.0 ** -lengths.astype(float)).sum() == 1)
        ids = np.random.default_rng(1).choice(n, 3000)
        code = Code(lengths)
        assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_licenses(spark):
    rows = {
        "Licensed under the Apache License, Version 2.0": ({"apache"}, {"apache-2.0"}),
        "a CC-BY b cc by-sa 4.0": ({"cc-by"}, {"cc-by", "cc-by-sa"}),
        "summit license; the MIT   License": ({"mit"}, {"mit"}),
        "nothing": (set(), set()),
        "": (set(), set()),
    }
    docs = spark.createDataFrame([(t, t) for t in [*rows, None]], "doc_id string, text string")
    for row in scan_licenses(docs).collect():
        base, found = rows.get(row.doc_id, (set(), set()))
        assert {x.label for x in row.base} == base and {x.label for x in row.detections} == found, row
    last = scan_licenses(docs).where(F.col("doc_id").startswith("a CC")).first()
    assert (last.n_words, last.base[0].n, last.base[0]["first"], last.base[0]["last"]) == (9, 2, 1, 4)


def _example(pattern: str) -> str:
    """A short text that a license signature matches: first alternatives, nothing optional."""
    text = pattern.removeprefix("(?<= )").removesuffix("(?= )")
    text = re.sub(r"\.\{[^}]*\}\??", "somebody", text)
    while "(" in text:
        text = re.sub(r"\(([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], text)
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", text.split("|")[0]))


def test_every_license_rule_is_tried_on_text_broken_over_comment_lines(spark):
    rules = license_rules()
    texts = [_example(rule["pattern"]).strip().replace(" ", "\n * ") for rule in rules]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    missed = [texts[r.doc_id] for r in scan_licenses(docs).collect() if not r.detections]
    assert not missed


PLAIN_NAMES = """
agpl-3.0: GNU Affero General Public License v3.0; agpl: GNU Affero General Public License; agpl: AGPL license
lgpl-3.0: GNU Lesser General Public License version 3; lgpl-2.1: GNU Lesser General Public License v2.1; lgpl: Lesser GPL
lgpl-2.0: GNU Library General Public License; gpl-3.0: GNU General Public License, version 3; gpl-2.0: GPLv2 license
gpl-1.0: GNU General Public License version 1; gpl: GNU General Public License; gfdl: GNU Free Documentation License
apache-2.0: Apache License, Version 2.0; apache-1.1: Apache Software License 1.1; apache-1.0: Apache License 1.0; apache: Apache License
mit-0: MIT No Attribution license; mit: MIT License; x11: X11 License; bsd-4-clause: original BSD license
bsd-3-clause: BSD 3-Clause License; bsd-2-clause: Simplified BSD License; 0bsd: Zero-Clause BSD License; bsd: BSD license
isc: ISC License; mpl-2.0: Mozilla Public License 2.0; mpl-1.1: Mozilla Public License 1.1; mpl: Mozilla Public License
epl-2.0: Eclipse Public License 2.0; epl-1.0: Eclipse Public License v1.0; epl: Eclipse Public License
cddl: Common Development and Distribution License; cpl: Common Public License 1.0; eupl: European Union Public Licence
osl: Open Software License 3.0; afl: Academic Free License; artistic-2.0: Artistic License 2.0; artistic: Artistic License
bsl-1.0: Boost Software License 1.0; busl-1.1: Business Source License 1.1; sspl-1.0: Server Side Public License
elastic-2.0: Elastic License 2.0; unlicense: The Unlicense; wtfpl: WTFPL license; zlib: zlib License; libpng: libpng license
python-2.0: Python Software Foundation License; php: PHP License; postgresql: PostgreSQL License; openssl: OpenSSL License
ofl-1.1: SIL Open Font License; odbl: Open Database License; pddl: Public Domain Dedication and License
odc-by: Open Data Commons Attribution License; cecill: CeCILL license; ms-pl: Microsoft Public License
ms-rl: Microsoft Reciprocal License; ncsa: University of Illinois/NCSA Open Source License; upl-1.0: Universal Permissive License
vim: Vim License; ruby: Ruby License; qpl: Q Public License; cc0-1.0: CC0 1.0 Universal
cc-by-nc-nd: CC BY-NC-ND 4.0; cc-by-nc-sa: CC BY-NC-SA 4.0; cc-by-nc: CC BY-NC 4.0; cc-by-nd: CC BY-ND 4.0
cc-by-sa: Creative Commons Attribution-ShareAlike 4.0; cc-by: Creative Commons Attribution 4.0 International
"""


def test_every_listed_license_is_found_by_its_plain_name(spark):
    names = [x.strip().split(": ") for x in re.split("[;\n]", PLAIN_NAMES.strip())]
    assert {label for label, _ in names} == {line.split(" | ")[0] for line in NAMES.strip().splitlines()}
    docs = spark.createDataFrame([(name, f"See the {name} for details.") for _, name in names], "doc_id string, text string")
    found = {r.doc_id: {x.label for x in r.detections} for r in scan_licenses(docs).collect()}
    assert {name: found[name] for label, name in names if found[name] != {label}} == {}


def test_url_lists_hold_as_of_the_fetch(spark):
    day = dt.date
    captures = [
        (1, "https://A.evil.com:80/x?q", day(2024, 1, 5)),
        (2, "http://evil.com/", day(2024, 1, 1)),
        (3, "http://evil.com", day(2024, 2, 1)),
        (4, "http://ok.com/bad/#a", day(2024, 1, 5)),
        (5, "http://notevil.com/", day(2024, 1, 5)),
        (6, None, day(2024, 1, 5)),
        (7, "http://evil.com/", None),
    ]
    changes = [("s", "Evil.com", "add", day(2024, 1, 2)), ("s", "evil.com", "remove", day(2024, 2, 1)), ("m", "ok.com/bad", "add", day(2023, 1, 1)), ("m", None, "add", None)]
    found = apply_url_lists(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at date"),
        spark.createDataFrame(changes, "list string, entry string, change string, changed_at date"),
    )
    assert {r.page_id: r.lists for r in found.collect()} == {1: ["s"], 2: [], 3: [], 4: ["m"], 5: [], 6: [], 7: []}


def test_mixture_fills_siblings_before_others(spark):
    rows = [(i, "a1", "en", 10) for i in range(4)] + [(100 + i, "a2", "en", 10) for i in range(96)] + [(300 + i, "b1", None, 10) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n int")
    found = mix_to_weights(docs, F.col("n"), share=0.5, most_epochs=2)
    taken = {(r.domain, r.source): r.t for r in found.groupBy("domain", "source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("t")).collect()}
    assert taken == {("a", "a1"): 80, ("a", "a2"): 420, ("b", "b1"): 500}
    assert mix_to_weights(docs.limit(0), F.col("n"), share=0.5).count() == 0


def test_quality_of_held_out_documents(spark):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "re") for b in ("na", "s", "ver", "ki")]
    rows = []
    for i in range(600):
        good = draw.random() < 0.7
        rows.append((i, " ".join(w if good else w.upper() + "!!" for w in draw.choices(words, k=draw.randint(5, 40))), int(good)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in quality_scores(docs, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")).collect()}
    held = [(found[i].predicted, q) for i, _, q in rows if found[i].held_out]
    assert len(held) > 100 and np.mean([p == q for p, q in held]) > 0.97 and found[900].score == found[901].score
    assert 0 < fit_trees(np.zeros((0, 3)), np.zeros(0)).scores(np.zeros((1, 3)))[0] < 1


def test_model_prefers_text_in_order(spark):
    draw = random.Random(9)

    def text() -> list[str]:
        return [w for _ in range(40) for w in draw.choice(["the cat sat", "a dog ran off", "one bird sang"]).split()]

    docs = spark.createDataFrame([(i, " ".join(text())) for i in range(400)], "doc_id long, text string").repartition(2)
    vocabulary = learn_vocabulary(docs.select("text"))
    network = train_network(look_up_words(docs, vocabulary), vocabulary)
    own = text()
    tests = spark.createDataFrame([(1, " ".join(own)), (2, " ".join(draw.sample(own, len(own)))), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(look_up_words(tests, vocabulary), vocabulary, network).collect()}
    assert found[1].perplexity < 0.7 * found[2].perplexity and found[3].perplexity is None and found[3].log_likelihood == 0


def test_every_word_keeps_its_own_count(spark):
    def words(letter: str) -> F.Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.concat(F.lit(letter), (F.col("id") * 100 + i).cast("string"))), " ")

    # 66,000 words that occur 8 times, and as many that occur once
    texts = spark.range(660).select(F.concat(F.repeat(F.concat(words("a"), F.lit(" ")), 8), words("b")).alias("text"))
    vocabulary = learn_vocabulary(texts)
    network = Network.new(getattr(vocabulary, "frequent", vocabulary).class_counts)
    for layer in network.parameters[:3]:
        layer[:] = 0  # blind to the words around
    tests = spark.createDataFrame([(8, "a17"), (1, "b17"), (64, "a5 a65000")], "doc_id long, text string")
    for row in score_texts(look_up_words(tests, vocabulary), vocabulary, network).collect():
        assert abs(row.log_likelihood - np.log(row.doc_id) + row.n_words * np.log(594_000)) < 0.05, row


def test_every_word_trains_the_network(spark, monkeypatch):
    trained, average = [], text_likelihood._average
    monkeypatch.setattr(text_likelihood, "_average", lambda copies: trained.append(sum(x[1] for x in copies)) or average(copies))
    monkeypatch.setattr(text_likelihood, "AVERAGED", 2)
    texts = spark.createDataFrame([(1, "one"), (1, "two words"), (None, "and now some more of them"), (4, None)], "doc_id int, text string").repartition(4)
    vocabulary = learn_vocabulary(texts)
    train_network(look_up_words(texts, vocabulary), vocabulary)
    assert sum(trained) == 9
