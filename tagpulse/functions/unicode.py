"""Unicode normalisation, which Spark SQL has no built-in for.

An Arrow-batched pandas UDF: each task normalises whole column batches with
the standard library, so no per-row JVM/Python round trip happens.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(col: Column | str) -> Column:
    """The NFC (composed) form of a string."""
    return _nfc(F.col(col) if isinstance(col, str) else col)


def fold_name(col: Column | str) -> Column:
    """Leading/trailing spaces removed and lower-cased, for loose name matching."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
