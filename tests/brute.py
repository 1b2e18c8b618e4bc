"""Plain-Python statements of job results, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import unicodedata

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$")
MARKER = "_dbt_utils_surrogate_key_null_"


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def instant(text):
    if text is None or not ISO.match(text):
        return None
    t = text.replace(" ", "T")
    if not re.search(r"(Z|[+-]\d{2}:?\d{2})$", t):
        t += "Z"
    try:
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def current(rows, keys=("uid",)):
    best = {}
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in best or r["_load_id"] > best[k]["_load_id"]:
            best[k] = r
    return list(best.values())


def loads(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def title(s):
    out, start = [], True
    for ch in s:
        out.append(ch.upper() if start else ch)
        cat = unicodedata.category(ch)
        start = ch.isspace() or (cat[0] in "PS" and ch != "'")
    return "".join(out)


def clean_name(v):
    if v is None:
        return None
    s = v.strip().lower()
    if "test" in s or len(s) < 2:
        return None
    return title(s)


def clean_email(v):
    if v is None:
        return None
    s = v.strip().lower()
    if (s == "" or "vivarent" in s or s.startswith("test")
            or not re.fullmatch(r"[a-z0-9._%+-]{2,}@[a-z0-9-]{2,}(\.[a-z0-9-]{2,})+", s)):
        return None
    return s


def clean_phone(v):
    if v is None:
        return None
    s = v.strip()
    if s == "" or re.search(r"[A-Za-z]", s):
        return None
    if s.startswith("+2020"):
        return "+20" + s[5:]
    if len(s) < 8:
        return None
    return "+" + re.sub(r"[^0-9]", "", s)


def guest_id(email, phone, first, last):
    if email is None and (phone is None or (first is None and last is None)):
        return None
    parts = [MARKER if p is None else p for p in (email, phone, first, last)]
    return hashlib.md5("-".join(parts).encode()).hexdigest()


def records(responses, endpoint, selector):
    out = []
    for r in responses:
        if r["endpoint"] != endpoint or r["status"] != 200 or r["body"] is None:
            continue
        body = loads(r["body"])
        value = body
        for part in selector.split("."):
            value = value.get(part) if isinstance(value, dict) else None
        for i, rec in enumerate(value or []):
            out.append((r, i, rec))
    return out
