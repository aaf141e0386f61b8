"""Banding a number into labels by ordered, inclusive-or-exclusive bounds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BandRule:
    """Values below ``bound`` (or at it, when ``inclusive``) get ``label``."""

    bound: float
    label: str
    inclusive: bool = False


# Salary bands: below 30000 is Bajo, 30000 to 45000 inclusive is Medio and
# anything higher is Alto (both 30000 and 45000 are Medio).
SALARY_BANDS = (BandRule(30000, "Bajo"), BandRule(45000, "Medio", inclusive=True))
SALARY_TOP_LABEL = "Alto"


def band(
    c: str | Column,
    rules: tuple[BandRule, ...] = SALARY_BANDS,
    otherwise: str = SALARY_TOP_LABEL,
    null_label: str | None = SALARY_TOP_LABEL,
) -> Column:
    """Label a value by the first rule it satisfies, else ``otherwise``.

    A NULL value satisfies no comparison; by default it falls through to the
    top label as a plain CASE chain does. Pass ``null_label=None`` to keep NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for rule in rules:
        test = col <= rule.bound if rule.inclusive else col < rule.bound
        expr = F.when(test, rule.label) if expr is None else expr.when(test, rule.label)
    if expr is None:
        return F.lit(otherwise)
    labelled = expr.otherwise(F.lit(otherwise))
    if null_label == otherwise:
        return labelled
    return F.when(col.isNull(), F.lit(null_label)).otherwise(labelled)
