"""Surrogate keys for model rows.

Keys are MD5 digests of the key parts written as text, so that they are
stable across engines and reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL key part; it must match the keys already
# published by earlier builds, so it is fixed.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: str | Column) -> Column:
    """MD5 of the parts as text joined by '-', NULL written as NULL_KEY_TEXT.

    Dates are written as YYYY-MM-DD and integers without padding.
    """
    texts = [F.coalesce(_as_col(p).cast("string"), F.lit(NULL_KEY_TEXT)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def pattern_key(*parts: str | Column) -> Column:
    """MD5 of the parts joined by '|', NULL written as the empty string."""
    texts = [F.coalesce(_as_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("|", *texts))
