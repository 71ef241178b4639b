"""Imputation rules compiled into one column expression per column.

A rule names a column, a fill value and the kinds of value it replaces: nulls (on by
default), exactly empty text, zeros and negatives. Rules apply in order and each sees
the output of the rules before it; all flags of one rule test the value that rule
receives. Null is neither zero nor negative, NaN matches nothing, and a rule naming
a column the rows lack is skipped. Predicates are chosen by column type, so a text
column is never compared with a number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    column: str
    value: Any
    on_nulls: bool = True
    on_empty: bool = False
    on_zeroes: bool = False
    on_negatives: bool = False


# Rules used when none are given: default fills for the flattened records.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("k_symbol", "NONE", on_empty=True),
    Rule("operation", "UNKNOWN"),
    Rule("balance", 0, on_nulls=False, on_negatives=True),
    Rule("loan_amount", 0),
    Rule("a12", 0),
)


def _numeric(t: T.DataType) -> bool:
    return isinstance(t, T.NumericType)


def _check_value(rule: Rule, t: T.DataType) -> None:
    if isinstance(t, T.StringType) and not isinstance(rule.value, str):
        raise TypeError(f"rule for {rule.column}: fill value {rule.value!r} is not text")
    if _numeric(t) and (isinstance(rule.value, (str, bool)) or not isinstance(rule.value, (int, float, Decimal))):
        raise TypeError(f"rule for {rule.column}: fill value {rule.value!r} is not a number")


def rule_expression(current: Column, t: T.DataType, rule: Rule) -> Column:
    """Apply one rule to the value ``current`` of a column of type ``t``."""
    _check_value(rule, t)
    hits: list[Column] = []
    if rule.on_nulls:
        hits.append(current.isNull())
    if rule.on_empty and isinstance(t, T.StringType):
        hits.append(current == F.lit(""))
    if rule.on_zeroes and (_numeric(t) or isinstance(t, T.BooleanType)):
        hits.append(current.cast("double") == F.lit(0.0) if _numeric(t) else ~current)
    if rule.on_negatives and _numeric(t):
        hits.append(current < F.lit(0))
    if not hits:
        return current
    hit = hits[0]
    for h in hits[1:]:
        hit = hit | h
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(rule.value).cast(t)).otherwise(current)


def impute(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Apply ``rules`` in order; one projection, same columns and types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs: dict[str, Column] = {}
    for rule in rules:
        if rule.column not in types:
            continue
        current = exprs.get(rule.column, F.col(rule.column))
        exprs[rule.column] = rule_expression(current, types[rule.column], rule)
    return df.withColumns({c: e.alias(c) for c, e in exprs.items()}) if exprs else df
