"""Text cleaning: missing-value tokens, trimming and Unicode normalization."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's UDF code with the task instead of importing it on the
# executors, so Python workers need nothing installed beyond pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Missing-value tokens of a spreadsheet-style CSV reader (the pandas defaults):
# exact text, case and spaces matter.
PANDAS_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Missing-value tokens recognised after trimming when cleansing landed CSV text.
CLEANSE_NA_TOKENS = (
    "", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "-nan", "None",
    "#N/A", "<NA>",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str, tokens=CLEANSE_NA_TOKENS, trim: bool = True) -> Column:
    """Trim (optionally) and turn any missing-value token into NULL."""
    v = F.trim(_col(c)) if trim else _col(c)
    return F.when(~v.isin(*tokens), v)


def _nfc_one(value: str) -> str:
    if unicodedata.is_normalized("NFC", value):
        return value
    return unicodedata.normalize("NFC", value)


def _name_key_one(value: str) -> str:
    return unicodedata.normalize("NFC", value.strip()).lower()


@F.pandas_udf(StringType())
def composed_name(values: pd.Series) -> pd.Series:
    """Names without surrounding white space and in composed form, their case kept."""
    return values.map(lambda v: unicodedata.normalize("NFC", v.strip()), na_action="ignore")


@F.pandas_udf(StringType())
def _nfc_udf(values: pd.Series) -> pd.Series:
    return values.map(_nfc_one, na_action="ignore")


@F.pandas_udf(StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(_name_key_one, na_action="ignore")


def nfc(c: Column | str) -> Column:
    """Text in Unicode composed form (NFC); NULL stays NULL.

    Spark has no Unicode normalization function, so this is an Arrow-batched
    pandas UDF.  Already-composed text (almost all of it) is returned as is.
    """
    return _nfc_udf(_col(c))


def normalized_name(c: Column | str) -> Column:
    """Grouping key for names: surrounding white space removed, NFC, full lower-case."""
    return _name_key_udf(_col(c))
