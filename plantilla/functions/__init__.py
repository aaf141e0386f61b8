"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation: no Python UDF is involved.
"""

from plantilla.functions.keys import is_blank, is_not_blank, loose_key
from plantilla.functions.labels import BandRule, band, SALARY_BANDS
from plantilla.functions.numbers import lenient_int

__all__ = [
    "is_blank",
    "is_not_blank",
    "loose_key",
    "BandRule",
    "band",
    "SALARY_BANDS",
    "lenient_int",
]
