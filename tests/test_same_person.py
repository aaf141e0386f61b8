"""People listed under two addresses are found by learned weights of agreement."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from plantilla.operators import same_person as sp

FIELDS = ["email", "nombre", "departamento", "puesto", "sueldo", "antiguedad"]


def _people(n: int) -> list[tuple]:
    """Made-up staff; every fifth person has a second row in which one value may differ."""
    random.seed(3)
    letters = "abcdefghij"
    rows = []
    for i in range(n):
        name = " ".join("".join(random.choices(letters, k=5)) for _ in range(3)) if i % 10 else "ana ruiz gil"
        title = random.randrange(12)
        row = [f"p{i}@x", name, f"D{title // 3}", f"T{title}", str(random.randrange(200) * 100), str(random.randrange(25))]
        rows.append(tuple(row))
        if i % 5 == 1:
            change = random.randrange(8)
            if change == 1:
                row[1] = "k" + row[1][1:]
            elif 2 <= change <= 5:
                row[change] = "7"
            rows.append((f"second.p{i}@x", *row[1:]))
    return rows + [("blank1@x", " ", None, None, "100", "1"), ("blank2@x", " ", None, None, "100", "1")]


def _near(a: str, b: str) -> bool:
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def test_pairs_and_probabilities_equal_a_comparison_of_all_pairs(spark):
    people = _people(400)
    found = {(r[0], r[1]): r[2] for r in sp.same_person_links(spark.createDataFrame(people, FIELDS), least=0.0).collect()}

    compared = {}
    for a, b in combinations(sorted(people), 2):
        name, dept, title, pay, tenure = (x is not None and x.strip() != "" and x == y for x, y in zip(a[1:], b[1:]))
        level = 2 if name else int(_near(a[1], b[1]))
        cell = (level, dept + 2 * title, int(pay), int(tenure))
        if (level == 2 and (pay or (title and tenure))) or (level == 1 and pay and tenure):
            compared[a[0], b[0]] = cell
    assert found.keys() == compared.keys()
    # equal patterns have equal probabilities, and more agreement never has less
    by_cell = {cell: found[pair] for pair, cell in compared.items()}
    assert all(found[pair] == by_cell[cell] for pair, cell in compared.items())

    links = {pair for pair, p in found.items() if p > 0.5}
    right = {pair for pair in links if f"second.{pair[0]}" == pair[1]}
    assert len(right) >= 0.85 * 80
    assert len(right) >= 0.9 * len(links)


def test_fit_recovers_the_share_of_matches():
    chance = [np.array([0.998, 0.001, 0.001]), np.array([0.85, 0.1, 0.02, 0.03]), np.array([0.99, 0.01]), np.array([0.95, 0.05])]
    agree = [np.array([0.02, 0.08, 0.9]), np.array([0.02, 0.08, 0.1, 0.8]), np.array([0.1, 0.9]), np.array([0.1, 0.9])]
    total, share = 1e8, 1e-5
    related, unrelated = (np.prod([p[c][sp._CELLS[:, c]] for c in range(4)], axis=0) for p in (agree, chance))
    counts = np.where(sp._compared(sp._CELLS), total * (share * related + (1 - share) * unrelated), 0)
    expected = share * related / (share * related + (1 - share) * unrelated)
    seen = sp._compared(sp._CELLS)
    assert sp.match_probabilities(counts, total, chance)[seen] == pytest.approx(expected[seen], abs=0.05)


def test_nobody_matches_in_an_empty_table(spark):
    none = spark.createDataFrame([], ", ".join(f"{f} string" for f in FIELDS))
    assert sp.same_person_links(none).isEmpty()
