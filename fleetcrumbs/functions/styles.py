"""Map-layer styling of points, computed as columns of the exported layer.

Each style reads the speed truncated toward zero, the value the GeoJSON
feature carries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_MAX = 1.7976931348623157e308


def is_finite(x: Column) -> Column:
    """True for finite doubles; false for NaN, infinities and null."""
    return F.coalesce((x >= F.lit(-_DOUBLE_MAX)) & (x <= F.lit(_DOUBLE_MAX)), F.lit(False))


def truncated_speed(speed: Column) -> Column:
    """Speed truncated toward zero (9.99 -> 9, -3.9 -> -3); null when not finite."""
    return F.when(is_finite(speed), speed.try_cast("bigint"))


# Speed bands: (lower bound of truncated speed, colour), ascending.
SPEED_BANDS = [(10, "orange"), (15, "yellow"), (25, "green")]
SPEED_BAND_BELOW = "red"


def speed_band(s: Column) -> Column:
    """Colour band of a truncated speed: red below 10, then orange, yellow, green."""
    expr = F.lit(SPEED_BAND_BELOW)
    for lower, colour in SPEED_BANDS:
        expr = F.when(s >= lower, F.lit(colour)).otherwise(expr)
    return expr


# Colour ramp stops: (truncated speed, (red, green, blue)); linear between
# stops per channel, held constant beyond the first and last.
SPEED_RAMP_STOPS = [
    (0, (244, 32, 4)),
    (4, (244, 32, 4)),
    (7, (209, 83, 4)),
    (10, (245, 183, 121)),
    (15, (249, 249, 71)),
    (20, (4, 244, 32)),
]


def ramp_channel(s: Column, channel: int) -> Column:
    """One RGB channel of the colour ramp at truncated speed ``s``, as a double."""
    stops = SPEED_RAMP_STOPS
    first_x, first_c = stops[0]
    last_x, last_c = stops[-1]
    sd = s.cast("double")
    expr = F.when(sd <= first_x, F.lit(float(first_c[channel])))
    for (x0, c0), (x1, c1) in zip(stops, stops[1:]):
        if x1 == x0:
            continue
        slope = (c1[channel] - c0[channel]) / (x1 - x0)
        expr = expr.when(sd <= x1, F.lit(float(c0[channel])) + (sd - F.lit(float(x0))) * F.lit(slope))
    return expr.otherwise(F.lit(float(last_c[channel])))


# Dot radius grows exponentially (base 1.75) between these truncated speeds.
RADIUS_LOW_SPEED = 10
RADIUS_HIGH_SPEED = 20
RADIUS_BASE = 1.75


def ramp_radius(s: Column, r_low: float = 5.0, r_high: float = 15.0) -> Column:
    """Dot radius: ``r_low`` up to speed 10, ``r_high`` from 20, exponential between."""
    sd = s.cast("double")
    span = RADIUS_HIGH_SPEED - RADIUS_LOW_SPEED
    weight = ((F.pow(F.lit(RADIUS_BASE), sd - F.lit(float(RADIUS_LOW_SPEED))) - F.lit(1.0))
              / F.lit(RADIUS_BASE ** span - 1.0))
    return (F.when(sd <= RADIUS_LOW_SPEED, F.lit(float(r_low)))
            .when(sd >= RADIUS_HIGH_SPEED, F.lit(float(r_high)))
            .otherwise(F.lit(float(r_low)) + F.lit(float(r_high - r_low)) * weight))


# Service-key styles: key -> (colour, radius); any other key, null included, is gray 5.
SERVICE_KEY_STYLES = {"W": ("red", 3), "S": ("green", 5), "U": ("blue", 5)}
SERVICE_KEY_OTHER = ("gray", 5)


def service_key_colour(key: Column) -> Column:
    expr = F.lit(SERVICE_KEY_OTHER[0])
    for k, (colour, _) in SERVICE_KEY_STYLES.items():
        expr = F.when(key == F.lit(k), F.lit(colour)).otherwise(expr)
    return F.coalesce(expr, F.lit(SERVICE_KEY_OTHER[0]))


def service_key_radius(key: Column) -> Column:
    expr = F.lit(SERVICE_KEY_OTHER[1])
    for k, (_, radius) in SERVICE_KEY_STYLES.items():
        expr = F.when(key == F.lit(k), F.lit(radius)).otherwise(expr)
    return F.coalesce(expr, F.lit(SERVICE_KEY_OTHER[1])).cast("int")


STYLE_PROPERTIES = ("colour", "red", "green", "blue", "radius")


def layer_style(layer: str) -> dict[str, Column]:
    """Colour and radius of the points of a map layer: a named colour, or its red, green and blue.

    The rush hour shows speed bands, the service days their service key, and all others the speed ramp, with smaller
    dots where two days are compared.
    """
    speed = truncated_speed(F.col("speed"))
    style = dict.fromkeys(STYLE_PROPERTIES, F.lit(None).cast("double")) | {"colour": F.lit(None).cast("string")}
    if layer == "weekday_rush_hour":
        return style | {"colour": speed_band(speed), "radius": F.lit(3.0)}
    if layer == "service_day_area":
        key = F.col("service_key")
        return style | {"colour": service_key_colour(key), "radius": service_key_radius(key).cast("double")}
    radii = (4.0, 8.0) if layer == "weather_comparison" else (5.0, 15.0)
    channels = {name: ramp_channel(speed, i) for i, name in enumerate(("red", "green", "blue"))}
    return style | channels | {"radius": ramp_radius(speed, *radii)}


# --- reference SQL (DuckDB) ---------------------------------------------------

_S = "CAST(trunc(speed) AS BIGINT)"
_FINITE_SPEED = "isfinite(speed)"
SPEED_BANDS_SQL = (f"SELECT tstamp, trip_id, CASE WHEN {_S} >= 25 THEN 'green' WHEN {_S} >= 15 THEN 'yellow' "
                   f"WHEN {_S} >= 10 THEN 'orange' ELSE 'red' END AS band FROM breadcrumb WHERE {_FINITE_SPEED}")


def _ramp_sql(channel: int) -> str:
    parts = [f"WHEN {_S} <= {SPEED_RAMP_STOPS[0][0]} THEN {float(SPEED_RAMP_STOPS[0][1][channel])}"]
    for (x0, c0), (x1, c1) in zip(SPEED_RAMP_STOPS, SPEED_RAMP_STOPS[1:]):
        parts.append(f"WHEN {_S} <= {x1} THEN {float(c0[channel])} + ({_S} - {x0}) * "
                     f"({float(c1[channel])} - {float(c0[channel])}) / {float(x1 - x0)}")
    return f"CASE {' '.join(parts)} ELSE {float(SPEED_RAMP_STOPS[-1][1][channel])} END"


SPEED_RAMP_SQL = (f"SELECT tstamp, trip_id, {_ramp_sql(0)} AS red, {_ramp_sql(1)} AS green, "
                  f"{_ramp_sql(2)} AS blue, CASE WHEN {_S} <= 10 THEN 5.0 WHEN {_S} >= 20 THEN 15.0 "
                  f"ELSE 5.0 + 10.0 * (pow(1.75, {_S} - 10) - 1) / (pow(1.75, 10) - 1) END AS radius "
                  f"FROM breadcrumb WHERE {_FINITE_SPEED}")
SERVICE_KEY_STYLE_SQL = ("SELECT b.tstamp, b.trip_id, CASE t.service_key WHEN 'W' THEN 'red' WHEN 'S' THEN 'green' "
                         "WHEN 'U' THEN 'blue' ELSE 'gray' END AS colour, CASE WHEN t.service_key = 'W' THEN 3 "
                         "ELSE 5 END AS radius FROM breadcrumb b JOIN trip t ON b.trip_id = t.trip_id")
