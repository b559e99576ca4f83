"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` as a top-level column that is evaluated only once per row.

    Predicate pushdown through a projection inlines the column's expression into the filter,
    which would parse every payload twice. Filters on a generator's output are not pushed down.
    """
    return explode(array(expression))
