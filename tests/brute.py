"""Plain-Python statements of the decoding rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import decimal
import json
import re

TIME_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$")

IMAGE = {
    "transaction_id": "str!",
    "customer_id": "int",
    "merchant_id": "int",
    "amount": "dec",
    "currency": "str",
    "status": "str",
    "payment_method": "str",
    "transaction_time": "int",
    "updated_at": "int",
}
ENRICHED_VALUE = {
    "customer_id": "int",
    "customer_name": "str",
    "customer_city": "str",
    "merchant_id": "int",
    "merchant_name": "str",
    "merchant_category": "str",
    "amount": "dec",
    "currency": "str",
    "status": "str",
    "payment_method": "str",
    "transaction_time": "time!",
}
REVENUE_VALUE = {
    "window_end": "time!",
    "merchant_name": "str",
    "merchant_category": "str",
    "total_revenue": "dec",
    "transaction_count": "int",
}


def parse(raw: bytes | None):
    """The JSON object in ``raw``, or None when it is not UTF-8 JSON for an object."""
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def fits_decimal(text: str) -> bool:
    try:
        d = decimal.Decimal(text.strip())
    except decimal.InvalidOperation:
        return False
    if not d.is_finite():
        return False
    return abs(d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)) < decimal.Decimal("10000000000000")


def field_ok(value, kind: str) -> bool:
    required = kind.endswith("!")
    kind = kind.rstrip("!")
    if value is None:
        return not required
    if kind == "str":
        return isinstance(value, str)
    if kind == "int":
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    if kind == "dec":
        return isinstance(value, str) and fits_decimal(value)
    if kind == "time":
        return isinstance(value, str) and bool(TIME_TEXT.match(value))
    raise ValueError(kind)


def object_ok(obj, spec: dict) -> bool:
    return isinstance(obj, dict) and all(field_ok(obj.get(k), kind) for k, kind in spec.items())


def envelope_outcome(raw: bytes | None, timed: bool = True) -> str:
    """'tombstone', 'decoded' or 'error' for a payment change record; ``timed`` demands its capture time."""
    if raw is None:
        return "tombstone"
    env = parse(raw)
    if env is None:
        return "error"
    op = env.get("op")
    if not isinstance(op, str) or op not in ("r", "c", "u", "d"):
        return "error"
    ts = env.get("ts_ms")
    if timed and not (isinstance(ts, int) and not isinstance(ts, bool)):
        return "error"
    if op in ("r", "c", "u") and not object_ok(env.get("after"), IMAGE):
        return "error"
    if op in ("u", "d") and not object_ok(env.get("before"), IMAGE):
        return "error"
    return "decoded"


def value_outcome(raw: bytes | None, spec: dict) -> str:
    if raw is None:
        return "tombstone"
    obj = parse(raw)
    return "decoded" if obj is not None and object_ok(obj, spec) else "error"
