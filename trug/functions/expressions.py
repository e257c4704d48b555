"""Helpers that reduce the cost of building and evaluating expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested model parameter as one literal, sent to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so the optimizer cannot inline it into downstream expressions.

    Predicate pushdown normally evaluates a computed column a second time when it is used in a
    filter. This does not apply to generator output.
    """
    return explode(array(expr))
