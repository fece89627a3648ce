"""Text normalisation for comparing catalogue names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WHITESPACE_RUN = re.compile(r"\s+")


def _normalise(value: str | None) -> str | None:
    if value is None:
        return None
    composed = unicodedata.normalize("NFC", value)
    return _WHITESPACE_RUN.sub(" ", composed).strip().casefold()


@F.pandas_udf(StringType())
def _normal_name_batch(names: pd.Series) -> pd.Series:
    return names.map(_normalise, na_action="ignore")


def normal_name(name: Column) -> Column:
    """Name in Unicode NFC, white-space runs collapsed to one space, trimmed, case-folded.

    Spark has no built-in Unicode normal form or full case folding, so this is
    an Arrow-batched pandas UDF; it runs once per catalogue row.
    """
    return _normal_name_batch(name)
