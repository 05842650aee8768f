"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
UTC = dt.timezone.utc


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``'YYYY-MM-DD'`` or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """Accept an ISO timestamp (UTC unless it names a zone) or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def day_start(day: str | dt.date) -> dt.datetime:
    """Midnight UTC opening ``day``."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(as_utc(value))


def event_date(c: str | Column = "time") -> Column:
    """UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(col(c))


def time_between(c: str | Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """Half-open ``[lo, hi)`` on a timestamp column; reaches Parquet as a pushed range."""
    return (col(c) >= ts_lit(lo)) & (col(c) < ts_lit(hi))


def dates_between(c: str | Column, first: dt.date, last: dt.date) -> Column:
    """Rows whose UTC date lies in ``[first, last]``, written as a timestamp range
    so that the filter is pushed to the scan."""
    return time_between(c, day_start(first), day_start(as_date(last) + dt.timedelta(days=1)))


def is_action(c: str | Column, value: str) -> Column:
    """Exact match: case and white space matter, NULL matches nothing."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds, 0 on empty input."""
    return F.count_if(cond)


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; NULL when den is 0 or either is NULL."""
    q = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return q * F.lit(float(scale)) if scale != 1.0 else q


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals with ties to even.

    Scaling and ``rint`` rounds the double actually stored, so 1.005 (stored
    just below) gives 1.0, as in Python and pandas.
    """
    scale = float(10**digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def relative_change(cur: str | Column, prev: str | Column) -> Column:
    """``(cur - prev) / prev`` as a fraction; NULL when either is NULL or prev is 0."""
    return F.try_divide(col(cur).cast("double") - col(prev).cast("double"), col(prev).cast("double"))


def bin_start(c: str | Column, origin: dt.datetime, width: dt.timedelta) -> Column:
    """Start of the left-closed bin ``[origin + k*width, origin + (k+1)*width)``
    holding the timestamp, for any integer k (also before the origin)."""
    o = F.lit(int(as_utc(origin).timestamp() * MICROS_PER_SECOND)).cast("long")
    w = F.lit(int(width.total_seconds() * MICROS_PER_SECOND)).cast("long")
    k = F.floor((F.unix_micros(col(c)) - o) / w)
    return F.timestamp_micros(k * w + o)


def week_start(d: str | Column) -> Column:
    """Monday opening the ISO week of a date."""
    return F.date_trunc("week", col(d)).cast("date")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def array_quantile(arr: str | Column, p: float) -> Column:
    """Quantile ``p`` of a numeric array with linear interpolation between
    order statistics (the rule of ``percentile`` and ``numpy.quantile``).
    NULL for an empty array."""
    s = F.array_sort(col(arr))
    n = F.size(s)
    pos = F.lit(float(p)) * (n - 1)
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    a = F.get(s, lo)
    b = F.get(s, F.least(lo + 1, n - 1))
    return a + frac * (b - a)


def iqr_fences(history: str | Column, k: float = 1.5) -> tuple[Column, Column]:
    """Lower and upper fences ``q25 - k*IQR`` and ``q75 + k*IQR``."""
    q25 = array_quantile(history, 0.25)
    q75 = array_quantile(history, 0.75)
    iqr = q75 - q25
    return q25 - F.lit(k) * iqr, q75 + F.lit(k) * iqr


def is_outside(x: str | Column, lower: Column, upper: Column) -> Column:
    """Strict test: a value equal to a fence is inside."""
    return (col(x) < lower) | (col(x) > upper)


def thousands(n: str | Column) -> Column:
    """An integer count with a comma every three digits ('12,345')."""
    return F.format_string("%,d", col(n).cast("long"))


def two_decimals(x: str | Column) -> Column:
    """Two decimals, ties half up; NULL stays NULL."""
    return F.when(col(x).isNotNull(), F.format_string("%.2f", col(x).cast("double")))


def signed_percent(x: str | Column) -> Column:
    """A fraction as a signed percentage with two decimals ('+12.50%'), 'n/a' for NULL."""
    pct = F.when(col(x).isNotNull(), F.format_string("%+.2f%%", col(x) * F.lit(100.0)))
    return F.coalesce(pct, F.lit("n/a"))


def day_label(d: str | Column) -> Column:
    """Day of month padded with a space to two characters, a space and the
    English three-letter month: ' 7 Jun'."""
    return F.concat(F.lpad(F.dayofmonth(col(d)).cast("string"), 2, " "), F.lit(" "),
                    F.date_format(col(d), "MMM"))


def md5_unit(text: Column) -> Column:
    """First 8 hexadecimal digits of the MD5 digest of ``text`` as an unsigned
    integer in ``[0, 2^32)``."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
