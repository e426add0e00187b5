"""Date arithmetic that is independent of the session time zone."""

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(INT(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
