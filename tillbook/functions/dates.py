"""Timestamps and dates of receipts.

Everything here is independent of the session time zone: instants are parsed
from text that carries its own offset, and wall times are derived from epoch
microseconds with an explicit zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional fraction, then Z, +HH:mm, -HH:mm or +HH.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$"
CSV_DATE = r"^\d{4}-\d{2}-\d{2}$"
CSV_TIME = r"^([01]?\d|2[0-3]):([0-5]\d)$"
# Dates as people write them in Poland and Germany: 14.03.2025, with a time 14.03.2025 18:05.
DOTTED_DATE = r"^\d{2}\.\d{2}\.\d{4}$"
DOTTED_DATE_TIME = r"^\d{2}\.\d{2}\.\d{4} ([01]\d|2[0-3]):[0-5]\d$"


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant with offset, or null for any other layout or an impossible date."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def instant_wall_time(instant: Column, tz) -> Column:
    """The wall-clock time (timestamp_ntz) of an instant in zone ``tz``."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    zone = tz if isinstance(tz, Column) else F.lit(tz)
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall)


def csv_date(text: Column) -> Column:
    """A valid calendar date written exactly yyyy-MM-dd, else null."""
    return F.when(text.rlike(CSV_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def dotted_date(text: Column) -> Column:
    """A valid calendar date written exactly dd.MM.yyyy, else null."""
    return F.when(text.rlike(DOTTED_DATE), F.try_to_date(text, "dd.MM.yyyy"))


def dotted_date_time(text: Column) -> Column:
    """A valid date and time written exactly dd.MM.yyyy HH:mm, as wall time, else null."""
    return F.when(text.rlike(DOTTED_DATE_TIME), csv_purchased_at(dotted_date(F.substring(text, 1, 10)), F.substring(text, 12, 5)))


def csv_time_ok(text: Column) -> Column:
    """True for H:mm or HH:mm with hour 0-23 and minute 0-59 (no surrounding spaces)."""
    return F.coalesce(text.rlike(CSV_TIME), F.lit(False))


def csv_purchased_at(date_value: Column, time_text: Column) -> Column:
    """Store-local purchase time: the date at the given time, or midnight when the time is unreadable."""
    hour = F.regexp_extract(time_text, CSV_TIME, 1).try_cast("int")
    minute = F.regexp_extract(time_text, CSV_TIME, 2).try_cast("int")
    at_time = date_value.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0))
    return F.when(csv_time_ok(time_text), at_time).otherwise(date_value.cast("timestamp_ntz"))


def month_text(ts: Column) -> Column:
    """yyyy-MM of a wall-clock timestamp."""
    return F.date_format(ts, "yyyy-MM")
