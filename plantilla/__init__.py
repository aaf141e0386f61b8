"""plantilla: Spark DataFrame operators and jobs for an HR analytics mart.

The library turns employee records scattered across a CSV employee file, a
relational table of project assignments and a collection of performance
review documents into one clean, partitioned, catalog-registered analytics
table, plus the data-quality and headcount reports that sit on top of it.

Everything is a function from DataFrames to DataFrames (or a job built from
them), so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"

from plantilla.plans.employee_mart import MartConfig, MartRules, build_mart, run_employee_mart
from plantilla.sources.tables import SourceSpec

__all__ = ["MartConfig", "MartRules", "SourceSpec", "build_mart", "run_employee_mart"]
