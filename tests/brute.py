"""Plain-Python statements of the order rules, used as test oracles.

These read small tables row by row; they exist only to check the Spark
operators on data the tests build or on the small sample tables.
"""

from __future__ import annotations

import json
import math
import re

INT_MIN, INT_MAX = -(2 ** 63), 2 ** 63 - 1
WHOLE_TEXT = re.compile(r"^\s*[+-]?[0-9]+(\.0*)?\s*$")


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def load_strict(raw: bytes | None):
    """Parse like the validator: strict JSON, no repeated keys, no NaN."""
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
        return ("ok", json.loads(text, object_pairs_hook=_pairs,
                                 parse_constant=_reject_constant))
    except (ValueError, _Dup, UnicodeDecodeError):
        return None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def price_ok(p):
    if _is_num(p):
        return math.isfinite(p)
    if isinstance(p, str):
        try:
            return math.isfinite(float(p.strip()))
        except ValueError:
            return False
    return False


def quantity_value(q):
    """The 64-bit whole quantity, or None when it breaks the rules."""
    if isinstance(q, bool):
        return None
    if isinstance(q, int):
        return q if INT_MIN <= q <= INT_MAX else None
    if isinstance(q, float):
        if math.isfinite(q) and q == int(q) and INT_MIN <= int(q) <= INT_MAX:
            return int(q)
        return None
    if isinstance(q, str) and WHOLE_TEXT.match(q):
        v = int(re.search(r"[+-]?[0-9]+", q).group(0))
        return v if INT_MIN <= v <= INT_MAX else None
    return None


def check(raw: bytes | None):
    """(valid, valid_strict, order dict or None)."""
    parsed = load_strict(raw)
    if parsed is None or not isinstance(parsed[1], dict):
        return False, False, None
    d = parsed[1]
    ok = all(isinstance(d.get(k), str) for k in ("order_id", "customer_id", "country"))
    if "currency" in d and not isinstance(d["currency"], str):
        ok = False
    items = d.get("items")
    if not isinstance(items, list):
        ok = False
    else:
        for it in items:
            if not isinstance(it, dict):
                ok = False
                break
            if not all(isinstance(it.get(k), str)
                       for k in ("product_id", "product_name", "category")):
                ok = False
            if not price_ok(it.get("unit_price")):
                ok = False
            if "quantity" not in it or quantity_value(it.get("quantity")) is None:
                ok = False
    return ok, ok and "currency" in d, d if ok else None


def priced(d: dict):
    """Typed items and total of a valid order (list order)."""
    items = []
    for it in d["items"]:
        p = float(it["unit_price"]) if not isinstance(it["unit_price"], str) \
            else float(it["unit_price"].strip())
        q = quantity_value(it["quantity"])
        items.append((it["product_id"], it["product_name"], it["category"], p, q, p * q))
    total = 0
    for it in items:
        total += it[5]
    return items, float(total)


def distinct_records(rows):
    """Rows (partition, offset, timestamp, value), one per (partition, offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1]), r)
    return list(seen.values())


def accepted(rows):
    """order_id -> (key, order dict) of the first valid record per id."""
    best = {}
    for p, o, ts, value in rows:
        ok, _, d = check(value)
        if not ok:
            continue
        key = (ts, p, o)
        if d["order_id"] not in best or key < best[d["order_id"]][0]:
            best[d["order_id"]] = (key, d)
    return best


def minute_runs(rows):
    """(partition, run_no) -> (bucket, first_offset, value, orders)."""
    acc = accepted(rows)
    per_part = {}
    for oid, (key, d) in acc.items():
        ts, p, o = key
        per_part.setdefault(p, []).append((o, ts.strftime("%Y-%m-%d %H:%M"), priced(d)[1]))
    out = {}
    for p, recs in per_part.items():
        run, last = 0, None
        for o, bucket, total in sorted(recs):
            if bucket != last:
                run += 1
                out[(p, run)] = [bucket, o, 0.0, 0]
                last = bucket
            out[(p, run)][2] += total
            out[(p, run)][3] += 1
    return out


def out_of_order(rows):
    """(partition, offset) -> lag in microseconds, for late records."""
    per_part = {}
    for p, o, ts, _ in distinct_records(rows):
        per_part.setdefault(p, []).append((o, ts))
    out = {}
    for p, recs in per_part.items():
        top = None
        for o, ts in sorted(recs):
            if top is not None and ts < top:
                d = top - ts
                out[(p, o)] = (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
            top = ts if top is None or ts > top else top
    return out
