"""Display labels for dashboard-style reports.

Fixed-point labels round the exact binary value of a double, half to even
(1/32 is ``0.0312``), as C's ``printf`` does; Java-style formatting rounds
the shortest decimal text instead, so the labels are formatted by a small
Arrow-batched helper.  Map labels are JSON with keys in code-point order,
``", "`` between entries, ``": "`` after keys and non-ASCII escaped.
Labels are for display; comparisons always use the raw values.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _fixed4(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else "%.4f" % v)


@pandas_udf(StringType())
def _fixed1(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else "%.1f" % v)


def fixed(value: Column, digits: int) -> Column:
    """Double as text with ``digits`` (1 or 4) decimals, exact rounding."""
    if digits == 4:
        return _fixed4(value)
    if digits == 1:
        return _fixed1(value)
    raise ValueError("digits must be 1 or 4")


@pandas_udf(StringType())
def _map_json(keys: pd.Series, values: pd.Series) -> pd.Series:
    out = []
    for ks, vs in zip(keys, values):
        if ks is None:
            out.append(None)
        else:
            out.append(json.dumps(dict(zip(ks, (int(v) for v in vs))), sort_keys=True))
    return pd.Series(out, dtype=object)


def map_label(value_map: Column) -> Column:
    """Count map as display JSON (sorted keys, ASCII escapes)."""
    return _map_json(F.map_keys(value_map), F.map_values(value_map))


def value_label(value_double: Column, value_map: Column) -> Column:
    """A store value for display: four decimals, map JSON, or ``None``."""
    return (
        F.when(value_double.isNotNull(), fixed(value_double, 4))
        .when(value_map.isNotNull(), map_label(value_map))
        .otherwise(F.lit("None"))
    )


def age_label(age_seconds: Column) -> Column:
    """``Ns`` below two minutes, else whole minutes ``Nm``; ``Awaiting`` if never seen."""
    return (
        F.when(age_seconds.isNull(), F.lit("Awaiting"))
        .when(age_seconds < 120, F.concat(age_seconds.cast("string"), F.lit("s")))
        .otherwise(F.concat(F.floor(age_seconds / 60).cast("bigint").cast("string"), F.lit("m")))
    )


def lag_label(lag_seconds: Column) -> Column:
    """Lag with one decimal and ``s``, or ``N/A`` when unknown."""
    return F.when(lag_seconds.isNull(), F.lit("N/A")).otherwise(
        F.concat(fixed(lag_seconds, 1), F.lit("s"))
    )
