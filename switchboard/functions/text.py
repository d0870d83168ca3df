"""Text expressions: word tokens and folded names.

Tokens are maximal runs of Unicode letters and decimal digits, lower-cased;
everything else separates them, so text without separators (such as Chinese
prose) is one token.  Tokenising is a built-in regular expression and stays
on the JVM.

Name folding needs canonical decomposition, which Spark has no built-in for,
so it is a small Arrow-batched pandas function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(c: str | Column) -> Column:
    """Array of lower-cased tokens of a text; empty for NULL text."""
    col = F.col(c) if isinstance(c, str) else c
    found = F.transform(F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), F.lit(0)), F.lower)
    return F.coalesce(found, F.array().cast("array<string>"))


def fold_name_text(text: str | None) -> str | None:
    """Trailing spaces removed, accents dropped after canonical decomposition,
    then case-folded.  Letters without a decomposition stay as they are."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.rstrip(" "))
    stripped = "".join(ch for ch in decomposed
                       if not unicodedata.category(ch).startswith("M"))
    return stripped.casefold()


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_name_text` for a string column."""
    return names.map(fold_name_text, na_action="ignore")
