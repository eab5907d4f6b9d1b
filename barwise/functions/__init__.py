"""Column-level helpers shared by the operators."""

from barwise.functions.columns import (
    BAR_VALUE_COLUMNS,
    bar_preference,
    bar_preference_key,
    band,
    flag,
    relative_change,
    round_half_away,
    safe_div,
    utc_date,
    utc_midnight,
)
from barwise.functions.keys import NULL_KEY_TEXT, pattern_key, surrogate_key

__all__ = [
    "BAR_VALUE_COLUMNS",
    "NULL_KEY_TEXT",
    "band",
    "bar_preference",
    "bar_preference_key",
    "flag",
    "pattern_key",
    "relative_change",
    "round_half_away",
    "safe_div",
    "surrogate_key",
    "utc_date",
    "utc_midnight",
]
