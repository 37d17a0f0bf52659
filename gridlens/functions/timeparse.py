"""Column expressions that turn landed text into typed values.

Parsing is per row: a malformed value becomes NULL and the row stays, so one
bad record never fails a job or changes the format used for its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO instant with a zone: date T time, optional fraction, then Z or +HH:MM / -HH:MM.
ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Zone-less 'YYYY-MM-DD HH:MM:SS', read as UTC.
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Either of the two shapes above, in one expression.
INSTANT_SHAPES = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})| \d{2}:\d{2}:\d{2})$"
# ISO date-time with an offset or Z, as written by building services (fraction optional).
ISO_OFFSET_LOCAL = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Parse reading-time text into a UTC instant, NULL when it is not a valid time.

    Accepted: ``2026-03-02T10:15:23.412Z``, ``2026-03-02T10:15:23+01:00`` (converted
    to UTC) and ``2026-03-02 10:15:23`` (no zone, read as UTC).  Impossible
    dates, empty text and anything else give NULL.  One regular expression
    admits exactly these shapes; Spark's native string-to-timestamp cast then
    does the parsing (zone-less text is read in the session zone, pinned to UTC
    by ``gridlens.session.ensure_utc``).
    """
    s = _col(c)
    return F.when(s.rlike(INSTANT_SHAPES), s.try_cast("timestamp"))


def parse_wall_clock(c: Column | str) -> Column:
    """The written local date-time of an ISO text with an offset, offset dropped.

    Returns ``timestamp_ntz``; NULL unless the text carries Z or an offset and
    the date-time is valid.
    """
    s = _col(c)
    local = F.regexp_extract(s, ISO_OFFSET_LOCAL, 1)
    return F.when(s.rlike(ISO_OFFSET_LOCAL), local.try_cast("timestamp_ntz"))


def nan_to_null(c: Column | str) -> Column:
    """Missing numbers are SQL NULL throughout; NaN is folded into NULL at ingest."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x.cast("double"))


def parse_date_text(c: Column | str) -> Column:
    """A 'YYYY-MM-DD' text as a date, NULL when invalid."""
    s = _col(c)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
