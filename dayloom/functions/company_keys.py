"""A key that is equal for the spellings of one company name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Legal forms that end a company's name without telling companies apart.
LEGAL_FORMS = {"co", "ltd", "llc", "inc", "corp"}


def _in_word(char: str) -> bool:
    """Letters, combining marks and decimal digits make words."""
    kind = unicodedata.category(char)
    return kind[0] in "LM" or kind == "Nd"


def match_key(name: str) -> str:
    """The words of a name in compatible Unicode form and lower case, without
    dots and closing legal forms; a name without a word stays as it is."""
    text = unicodedata.normalize("NFKC", name).lower()
    words = "".join(c if _in_word(c) else " " for c in text.replace(".", "")).split(" ")
    words = [w for w in words if w]
    while len(words) > 1 and words[-1] in LEGAL_FORMS:
        words.pop()
    return " ".join(words) or text


@F.pandas_udf(StringType())
def company_key(names: pd.Series) -> pd.Series:
    """``match_key`` of every name.  Spark has no function for Unicode's
    compatible forms, so this runs in Python: use it on distinct names."""
    return names.map(match_key, na_action="ignore")
