"""The published report sentence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaprank.settings import REPORT_TEMPLATE


def report_sentence(ranks: Sequence[Column], template: str = REPORT_TEMPLATE) -> Column:
    """Fill six positions into the report template as plain decimal integers.

    A missing position prints as 0, never as `null`.
    """
    return F.format_string(template, *[F.coalesce(r, F.lit(0)).cast("int") for r in ranks])
