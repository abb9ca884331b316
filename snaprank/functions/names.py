"""Unicode-aware comparison of area names.

Spark has no Unicode normalisation or full case folding built in, so these two helpers are
small vectorised (Arrow-batched) pandas UDFs. Callers apply them to distinct names after an
aggregation, never to every record.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Ship these helpers to Python workers by value, so workers need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFC", s)


def _loose(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFC", s).strip().casefold()


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name."""
    return names.map(_nfc)


@F.pandas_udf(StringType())
def loose_form(names: pd.Series) -> pd.Series:
    """NFC form, without leading and trailing white space, with full case folding: names
    equal in this form differ only in Unicode form, case or surrounding blanks."""
    return names.map(_loose)


def is_variant_of(name: Column, target: str) -> Column:
    """True when `name` differs from `target` but matches it after NFC, trimming and case
    folding: a spelling that an exact match misses."""
    return (name != F.lit(target)) & (loose_form(name) == F.lit(_loose(target)))
