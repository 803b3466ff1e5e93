"""Text normalising for matching names typed by senders against a registry."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_name(text: str | None) -> str | None:
    """Compose, strip accents, case-fold, trim and collapse white space."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", unicodedata.normalize("NFC", text))
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


@F.pandas_udf(T.StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    """Vectorised ``normalise_name`` over an Arrow batch of names."""
    return names.map(normalise_name, na_action="ignore")
