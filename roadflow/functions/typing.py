"""Column typing rules applied once when passages enter the system.

Every rule is a pure column expression, so typing stays inside whole-stage
code generation and never throws under ANSI mode: text that does not have
the exact expected shape becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shapes accepted by the typing rules; \z anchors at the very end
# so a trailing line break is not accepted.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def typed_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day, else null."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def typed_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-less wall-clock timestamp, else null."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def typed_speed(text: Column | str) -> Column:
    """Whole km/h: ASCII digits once surrounding spaces are removed, else null
    (so ``-1``, ``58.5``, ``--`` and the empty string give null)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def has_car(car: Column | str = "car") -> Column:
    """True for a usable plate: present and not empty."""
    c = _col(car)
    return c.isNotNull() & (c != F.lit(""))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp, by
    calendar arithmetic, so the session time zone and its daylight-saving
    changes play no part."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

