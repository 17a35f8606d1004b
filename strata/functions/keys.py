"""Normalised keys for dirty text columns of the device feed.

Platform and serial keys are Spark built-ins and run inside whole-stage code generation.  Spark
has no Unicode normalisation function, so the maker key is a vectorised pandas UDF; callers apply
it to distinct raw values (a handful of spellings), not to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    # Trim leading and trailing white space of any kind (``trim`` removes only ASCII spaces); the
    # (?U) flag makes \s match Unicode white space such as no-break spaces.
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def platform_key(platform: str | Column) -> Column:
    """Platform trimmed, lower-cased, with '-' read as '_' ('Smart-TV' -> 'smart_tv')."""
    return F.translate(F.lower(_strip(_col(platform))), "-", "_")


def serial_key(serial: str | Column) -> Column:
    """Serial number trimmed and upper-cased."""
    return F.upper(_strip(_col(serial)))


def fold_maker_name(value: str | None) -> str | None:
    """NFC form of ``value``, outer white space removed, letters lower-cased."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def _maker_key_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_maker_name, na_action="ignore")


def manufacturer_key(manufacturer: str | Column) -> Column:
    """Maker name in Unicode composed form (NFC), trimmed and lower-cased; inner spaces stay.

    Composed and decomposed accents, case and outer spaces do not matter; distinct letters
    (o and ø) stay distinct.  Null stays null.
    """
    return _maker_key_udf(_col(manufacturer))
