"""Unicode normal forms of names and notes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_text(name: str | None) -> str | None:
    """White space removed at both ends, Unicode NFC, lower case."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name.strip()).lower()


def normalized_name(name: Column) -> Column:
    """The normal form of an activity or group name (see :func:`normalize_text`).

    Spark has no Unicode NFC function, so this is one Arrow-batched pandas UDF.
    Its body is local, so it ships by value and executors need no copy of
    this package. Apply it to a dimension (tags, groups), never to per-use rows.
    """
    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: None if s is None else ud.normalize("NFC", s.strip()).lower())

    return pandas_udf(normalize, StringType())(name)


def composed(text: Column) -> Column:
    """The text in Unicode NFC, by the same kind of UDF as :func:`normalized_name`."""
    def compose(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        return texts.map(lambda s: None if s is None else ud.normalize("NFC", s))

    return pandas_udf(compose, StringType())(text)
