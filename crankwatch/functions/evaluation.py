"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters use it.

    Predicate pushdown makes Catalyst inline a projected expression into every filter. A generator
    acts as an optimization barrier, so a single-element ``explode`` avoids repeated parsing.
    """
    return F.explode(F.array(expression))
