"""Column expressions: token coercion, keys, windows and URL hosts."""

from eventlens.functions.coerce import (
    coerce_date,
    coerce_double,
    coerce_flag,
    coerce_int,
    coerce_long,
    empty_to_null,
)
from eventlens.functions.keys import (
    MS_PER_DAY,
    ORIGIN_DATE,
    epoch_day,
    religion_prefix,
    url_host,
    div_toward_zero,
    window_index,
    window_start_day,
    window_start_ms,
)

__all__ = [
    "MS_PER_DAY",
    "ORIGIN_DATE",
    "coerce_date",
    "coerce_double",
    "coerce_flag",
    "coerce_int",
    "coerce_long",
    "empty_to_null",
    "div_toward_zero",
    "epoch_day",
    "religion_prefix",
    "url_host",
    "window_index",
    "window_start_day",
    "window_start_ms",
]
