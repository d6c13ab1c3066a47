"""Calendar features derived from a timezone-naive timestamp."""


def calendar_fields(timestamp: str) -> dict[str, str]:
    """Return expressions for hour, weekday (Monday is 0), their cyclical encodings and a weekend flag."""
    hour = f"hour({timestamp})"
    weekday = f"weekday({timestamp})"
    hour_angle = f"2 * pi() * {hour} / 24"
    day_angle = f"2 * pi() * {weekday} / 7"
    return {
        "hour_of_day": f"double({hour})",
        "day_of_week": f"double({weekday})",
        "is_weekend": f"double({weekday} >= 5)",
        "hour_sin": f"sin({hour_angle})",
        "hour_cos": f"cos({hour_angle})",
        "day_sin": f"sin({day_angle})",
        "day_cos": f"cos({day_angle})",
    }
