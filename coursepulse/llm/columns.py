"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however often ``body`` uses it.

    Inside a lambda, a plain reference to a computed array would compute it again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
