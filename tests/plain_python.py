"""Plain-Python statement of the staging and star-schema rules.

Row by row, with the standard library only (json, ast, zoneinfo, hashlib),
so the Spark plans can be compared against an independent implementation on
small tables.
"""

from __future__ import annotations

import ast
import datetime as dt
import decimal
import hashlib
import json
import math
import re
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

LABEL = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
UTC = dt.timezone.utc


def parse_payload(text):
    """dict for a JSON or Python-literal object, else None."""
    if text is None or not text.strip():
        return None
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
    return value if isinstance(value, dict) else None


def leaf_text(v):
    """Text of a leaf as the staging layer reads it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def to_double(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def to_bigint(text):
    if text is None or not INT_TEXT.match(text):
        return None
    return int(text)


def parse_label(label):
    if label is None or not LABEL.match(label):
        return None
    try:
        return dt.datetime.strptime(label, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def zone(name):
    if name is None:
        return None
    try:
        return ZoneInfo(name)
    except (ZoneInfoNotFoundError, ValueError):
        return None


def local_to_utc(local, tz):
    """Wall time to UTC: gaps move forward, overlaps take the earlier instant."""
    if local is None or tz is None:
        return None
    # fold=0 uses the offset in force before a transition, which gives the
    # same instant as shifting a gap time forward by the gap.
    return local.replace(tzinfo=tz).astimezone(UTC).replace(tzinfo=None)


def utc_to_local_date(utc, tz):
    if utc is None or tz is None:
        return None
    return utc.replace(tzinfo=UTC).astimezone(tz).date()


def _get(arr, i):
    if not isinstance(arr, list) or i >= len(arr):
        return None
    return leaf_text(arr[i])


def stage_rows(raw_rows):
    """Staging rows (dicts) for raw rows of (fetch_time, text, source)."""
    out = []
    for fetch_time, text, source in raw_rows:
        p = parse_payload(text) or {}
        units = p.get("hourly_units") if isinstance(p.get("hourly_units"), dict) else {}
        hourly = p.get("hourly") if isinstance(p.get("hourly"), dict) else {}
        tz_name = leaf_text(p.get("timezone"))
        tz = zone(tz_name)
        base = {
            "fetch_time": fetch_time, "insertion_source": source,
            "latitude": to_double(leaf_text(p.get("latitude"))),
            "longitude": to_double(leaf_text(p.get("longitude"))),
            "generationtime_ms": to_double(leaf_text(p.get("generationtime_ms"))),
            "utc_offset_seconds": to_bigint(leaf_text(p.get("utc_offset_seconds"))),
            "timezone": tz_name,
            "timezone_abbreviation": leaf_text(p.get("timezone_abbreviation")),
            "elevation": to_double(leaf_text(p.get("elevation"))),
            "hourly_units_time": leaf_text(units.get("time")),
            "hourly_units_temperature_2m": leaf_text(units.get("temperature_2m")),
            "hourly_units_precipitation_probability":
                leaf_text(units.get("precipitation_probability")),
        }
        times = hourly.get("time")
        temps = hourly.get("temperature_2m")
        precs = hourly.get("precipitation_probability")
        for i in range(24):
            la, lf = parse_label(_get(times, i)), parse_label(_get(times, i + 24))
            ta = local_to_utc(la, tz)
            row = dict(base)
            row.update({
                "local_date": la.date() if la else None,
                "hourly_time": ta, "time_actual": ta, "time_forecast": local_to_utc(lf, tz),
                "temperature_2m_actual": to_double(_get(temps, i)),
                "temperature_2m_forecast": to_double(_get(temps, i + 24)),
                "precipitation_probability_actual": to_bigint(_get(precs, i)),
                "precipitation_probability_forecast": to_bigint(_get(precs, i + 24)),
                "_tz": tz,
            })
            out.append(row)
    return out


# ----------------------------------------------------------------- keys

def java_double_text(x: float) -> str:
    """Double text as the JVM prints it (shortest digits, E-notation outside 1e-3..1e7)."""
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        if "e" in text or "E" in text:
            text = format(decimal.Decimal(text), "f")
        return text if "." in text else text + ".0"
    d = decimal.Decimal(repr(x)).normalize()
    sign, digits, exp = d.as_tuple()
    mantissa = "".join(map(str, digits))
    e = exp + len(digits) - 1
    body = mantissa[0] + "." + (mantissa[1:] or "0")
    return ("-" if sign else "") + body + "E" + str(e)


def key_text(v):
    if v is None:
        return "__null__"
    if isinstance(v, float):
        return java_double_text(v + 0.0)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def md5_key(*values) -> str:
    return hashlib.md5("-".join(key_text(v) for v in values).encode("utf-8")).hexdigest()


def guarded(*values):
    return None if any(v is None for v in values) else md5_key(*values)


# ----------------------------------------------------------------- star

LOC = ["latitude", "longitude", "elevation", "timezone", "timezone_abbreviation"]
UNITS = ["hourly_units_time", "hourly_units_temperature_2m",
         "hourly_units_precipitation_probability"]


def keyed(stage):
    for r in stage:
        r["date_actual"] = utc_to_local_date(r["time_actual"], r["_tz"])
        r["date_forecast"] = utc_to_local_date(r["time_forecast"], r["_tz"])
        r["date_sk"] = guarded(r["date_actual"], r["date_forecast"])
        r["location_sk"] = guarded(*[r[c] for c in LOC])
        r["units_sk"] = guarded(*[r[c] for c in UNITS])
        r["weather_reading_sk"] = md5_key(r["date_sk"], r["location_sk"], r["units_sk"],
                                          r["hourly_time"])
    return stage


def _desc_nulls_last(v):
    return (v is not None, v if v is not None else 0)


def fact(stage):
    """Winning staging row per reading key."""
    best = {}
    order = ["fetch_time", "time_forecast", "temperature_2m_actual", "temperature_2m_forecast",
             "precipitation_probability_actual", "precipitation_probability_forecast"]

    def rank(r):
        return tuple(_desc_nulls_last(r[c]) if not isinstance(r[c], dt.datetime)
                     else (True, r[c].timestamp()) for c in order)

    for r in stage:
        k = r["weather_reading_sk"]
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    return list(best.values())


def mart(fact_rows, run_ts):
    groups = {}
    for r in fact_rows:
        k = (r["location_sk"], r["date_sk"])
        groups.setdefault(k, []).append(r)
    out = []
    for (loc, date), rows in groups.items():
        temps = [r["temperature_2m_actual"] for r in rows if r["temperature_2m_actual"] is not None]
        precs = [r["precipitation_probability_actual"] for r in rows
                 if r["precipitation_probability_actual"] is not None]
        first = rows[0]
        out.append({
            "trend_id": md5_key(loc, date),
            "reading_date": first["date_actual"] if date is not None else None,
            "location_latitude": first["latitude"] if loc is not None else None,
            "location_longitude": first["longitude"] if loc is not None else None,
            "avg_temperature": sum(temps) / len(temps) if temps else None,
            "max_temperature": max(temps) if temps else None,
            "min_temperature": min(temps) if temps else None,
            "avg_precipitation_chance": sum(precs) / len(precs) if precs else None,
            "mart_updated_at": run_ts,
        })
    return out
