"""String lists built by aggregation (``listagg``) with a defined order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_join(value: str, sep: str, order_by: str) -> Column:
    """Join non-NULL values with ``sep`` in ``order_by`` order; NULL when none.

    ``order_by`` is a SQL ORDER BY list, e.g. ``"name ASC NULLS LAST, patch_id"``.
    Repeats are kept.
    """
    return F.expr(f"listagg({value}, '{sep}') WITHIN GROUP (ORDER BY {order_by})")


def distinct_join(value: str, sep: str = ",") -> Column:
    """Join the distinct non-NULL values in ascending code-point order; NULL when none."""
    return F.expr(f"listagg(DISTINCT {value}, '{sep}') WITHIN GROUP (ORDER BY {value})")
