"""Color and text formatting for the map."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA_TEXT = "No data"

# Map palette: gray for missing data, and the color at each stop of the 0..1 scale.
NO_DATA_COLOR = "#cccccc"
COLOR_STOPS = {
    0.0: "#fee5d9",
    0.5: "#fcae91",
    0.6: "#fb6a4a",
    0.7: "#de2d26",
    1.0: "#a50f15",
}


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties toward positive infinity."""
    return F.floor(value + 0.5)


def _interpolate_color(start_color: str, end_color: str, fraction: Column) -> Column:
    """Linearly interpolate each RGB channel from `start_color` to `end_color` by `fraction`."""
    channels = zip(
        bytes.fromhex(start_color[1:]), bytes.fromhex(end_color[1:]), strict=True
    )
    digits = [
        F.lpad(F.hex(round_half_up(start + (end - start) * fraction)), 2, "0")
        for start, end in channels
    ]
    return F.lower(F.concat(F.lit("#"), *digits))


def fill_color(scaled: Column) -> Column:
    """Map a value on the 0..1 scale to a `#rrggbb` color."""
    segments = [
        F.when(
            scaled <= high,
            _interpolate_color(
                COLOR_STOPS[low], COLOR_STOPS[high], (scaled - low) / (high - low)
            ),
        )
        for low, high in pairwise(COLOR_STOPS)
    ]
    return F.coalesce(*segments, F.lit(NO_DATA_COLOR))


def format_percent(rate: Column) -> Column:
    """Format a rate as a percentage with one decimal, such as `50.0%`, or `No data` if null or non-finite."""
    tenths = round_half_up(rate * 100 * 10)
    percent = (tenths.cast("decimal(20,0)") / 10).cast("decimal(20,1)").cast("string")
    return F.when(F.abs(rate) < float("inf"), F.concat(percent, F.lit("%"))).otherwise(
        NO_DATA_TEXT
    )


def format_count(count: Column | str) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(count, 0)
