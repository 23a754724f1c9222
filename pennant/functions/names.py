"""Folding player names for variant detection.

Spark has no Unicode normalisation function, so the fold runs as a pandas
UDF (Arrow batches).  This module is pickled by value, so executors need no
copy of the package to run it.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(s: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks and ``*``, collapse spaces, lowercase."""
    if s is None:
        return None
    d = unicodedata.normalize("NFKD", s)
    d = "".join(ch for ch in d if not unicodedata.combining(ch)).replace("*", "")
    return " ".join(d.split()).lower()


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised ``fold_text`` over a column of names."""
    return names.map(fold_text)
