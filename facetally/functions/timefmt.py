"""Render instants as text at a fixed UTC offset.

All renderings go through ``convert_timezone(target, ts)``, which yields the wall clock at
``target`` as a ``TIMESTAMP_NTZ``; formatting that value does not depend on the session time
zone, so the output is the same whatever zone the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _offset_suffix(offset: str) -> str:
    """'+03:00' is shown as '+03'; an offset with minutes keeps them, as in '+05:30'."""
    return offset[:3] if offset.endswith(":00") else offset


def wall_clock(ts, offset: str) -> Column:
    """The wall clock of instant ``ts`` at ``offset``, as a zone-free timestamp."""
    return F.convert_timezone(None, F.lit(offset), _col(ts))


def local_text(ts, offset: str = "+03:00") -> Column:
    """'YYYY-MM-DD HH:MM:SS+03': an instant at a fixed offset, to the second."""
    return F.concat(
        F.date_format(wall_clock(ts, offset), "yyyy-MM-dd HH:mm:ss"),
        F.lit(_offset_suffix(offset)),
    )


# Largest magnitude of epoch seconds whose microseconds still fit in a timestamp.
MAX_EPOCH_SECONDS = 9_000_000_000_000


def seconds_in_range(seconds) -> Column:
    """``seconds`` when it can be a timestamp, else null (rather than an overflow error)."""
    col = _col(seconds)
    return F.when(F.abs(col) < F.lit(MAX_EPOCH_SECONDS), col)


def local_text_from_seconds(seconds, offset: str = "+03:00") -> Column:
    """:func:`local_text` of whole epoch seconds; null and out-of-range values give null."""
    return local_text(F.timestamp_seconds(seconds_in_range(seconds)), offset)


def c_locale_text(ts, offset: str = "+03:00") -> Column:
    """C-locale ``%c`` form at ``offset``: 'Fri May  1 15:00:00 2020' (day padded with a space)."""
    wc = wall_clock(ts, offset)
    return F.concat(
        F.date_format(wc, "EEE MMM "),
        F.lpad(F.date_format(wc, "d"), 2, " "),
        F.date_format(wc, " HH:mm:ss yyyy"),
    )


def utc_text(ts) -> Column:
    """'YYYY-MM-DD HH:MM:SS UTC', any fraction of a second dropped."""
    return F.date_format(wall_clock(ts, "UTC"), "yyyy-MM-dd HH:mm:ss 'UTC'")


def utc_text_micros(ts) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff UTC', with six fraction digits."""
    return F.date_format(wall_clock(ts, "UTC"), "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'")


def epoch_seconds(ts) -> Column:
    """Epoch seconds with microseconds, as a double."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)
