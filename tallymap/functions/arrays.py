"""Array literals and a predicate pushdown barrier that prevents repeated evaluation of an expression."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Return an array literal that keeps its element type even when empty."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_pushdown_barrier(column: Column | str) -> Column:
    """Wrap a column in a single-row generator to block predicate pushdown, leaving its value unchanged.

    Spark pushes a filter towards the scan by inlining the expressions it references, which would split or
    clean the same string once per predicate. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(column))
