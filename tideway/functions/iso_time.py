"""Parsing of device-reported timestamps. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

# An ISO date with an optional time. Groups: date, hours and minutes, seconds, offset.
_ISO_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
# Fast path: the common formats include seconds and need no normalization before the cast.
_WITH_SECONDS_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_WITHOUT_OFFSET_PATTERN = _WITH_SECONDS_PATTERN + r"\z"
_WITH_OFFSET_PATTERN = _WITH_SECONDS_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"


def parse_iso_time(text: Column) -> Column:
    """Parse a yyyy-MM-dd date with an optional ISO time after ``T`` or a space; null if invalid.

    The time defaults to midnight and the offset to UTC. A plain cast would also accept bare years
    and times of day, and would assume the session time zone.
    """

    def extract_group(group: int, default: str = "") -> Column:
        extracted = regexp_extract(text, _ISO_TIME_PATTERN, group)
        return (
            when(extracted == "", default).otherwise(extracted)
            if default
            else extracted
        )

    normalized = concat(
        extract_group(1),
        lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    return (
        when(text.rlike(_WITHOUT_OFFSET_PATTERN), concat(text, lit("Z")))
        .when(text.rlike(_WITH_OFFSET_PATTERN), text)
        .when(text.rlike(_ISO_TIME_PATTERN), normalized)
        .try_cast("timestamp_ltz")
    )
