"""Unicode folding keys, run as Arrow-batched pandas UDFs.

Spark has no Unicode normalization function, so these two small helpers run in
Python over whole Arrow batches; everything around them stays in the JVM.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def _title_key(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


def _name_key(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACE_RUN.sub(" ", bare).strip().lower()


@F.pandas_udf(T.StringType())
def title_key(names: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, lower-cased."""
    return names.map(_title_key, na_action="ignore")


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKD form without combining marks, white space runs made one space, trimmed, lower-cased."""
    return names.map(_name_key, na_action="ignore")
