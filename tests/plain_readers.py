"""Plain-Python readings of feed messages and landed lines, used as brute-force expectations.

They state the decoding rules row by row with the standard library, independent
of the Spark implementation under test.
"""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime, timezone

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|\+00:00)?$")


def json_object(text: str | None) -> dict | None:
    """The parsed object when the text is one complete JSON object, else None."""
    if text is None:
        return None
    stripped = text.strip()
    if not (stripped.startswith("{") and stripped.endswith("}")):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_value(raw: bytes | None) -> dict | None:
    if raw is None:
        return None
    try:
        return json_object(raw.decode("utf-8"))
    except UnicodeDecodeError:
        return None


def str_field(obj: dict | None, name: str) -> str | None:
    v = obj.get(name) if obj else None
    return v if isinstance(v, str) else None


def int_field(obj: dict | None, name: str, bits: int = 64) -> int | None:
    v = obj.get(name) if obj else None
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    limit = 2 ** (bits - 1)
    return v if -limit <= v < limit else None


def num_field(obj: dict | None, name: str) -> float | None:
    v = obj.get(name) if obj else None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def iso_utc(text: str | None) -> datetime | None:
    """ISO text read as UTC, returned as a naive UTC datetime (microseconds truncated)."""
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    year, month, day, hour, minute, second = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or ".0")[1:7].ljust(6, "0"))
    try:
        return datetime(year, month, day, hour, minute, second, micros, tzinfo=timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def field_ok(obj: dict, name: str, kind: str) -> bool:
    """A present, non-null field has the JSON type its declared type needs."""
    if name not in obj or obj[name] is None:
        return True
    v = obj[name]
    if kind == "string":
        return isinstance(v, str)
    if kind in ("bigint", "int"):
        return int_field(obj, name, 64 if kind == "bigint" else 32) is not None
    if kind == "double":
        return num_field(obj, name) is not None
    raise ValueError(kind)


def csv_split(line: str) -> list[str | None]:
    """Fields of one CSV line (double quotes group commas); empty fields are None."""
    fields = next(csv.reader([line]))
    return [f if f != "" else None for f in fields]


def is_int_text(text: str | None, bits: int = 64) -> bool:
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return False
    limit = 2 ** (bits - 1)
    return -limit <= int(text) < limit


def is_decimal_text(text: str | None) -> bool:
    return text is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) is not None
