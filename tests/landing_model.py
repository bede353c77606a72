"""A plain-Python model of the landing rules, used as the brute-force side of the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

NAME = re.compile(r"^landing/jobs_([^/]+)_p([0-9]+)_([0-9]{8})_([0-9]{6})\.json$")
MISSING = object()


def parse_name(path: str):
    m = NAME.match(path)
    if not m:
        return None
    try:
        run = dt.datetime.strptime(m.group(3) + m.group(4), "%Y%m%d%H%M%S")
    except ValueError:
        return None
    return m.group(1), int(m.group(2)), run


def load_body(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return MISSING


def iso(text):
    if not isinstance(text, str) or text == "":
        return None
    if not re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$", text):
        return None
    try:
        v = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def get_path(rec, dotted: str):
    cur = rec
    for part in dotted.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return MISSING
        cur = cur[part]
    return cur


def state(value) -> str:
    if value is MISSING:
        return "absent"
    if value is None:
        return "null"
    if value == "" or value == []:
        return "empty" if not isinstance(value, bool) else "present"
    return "present"


def files(page_files: pd.DataFrame):
    """(path, name parts or None, parsed doc or MISSING) per landed file."""
    out = []
    for path, body in zip(page_files.file_path, page_files.body):
        out.append((path, parse_name(path), load_body(body)))
    return out


def records(page_files: pd.DataFrame):
    """(path, category, page, run, pos, record) for records of accepted, readable files."""
    out = []
    for path, parts, doc in files(page_files):
        if parts is None or doc is MISSING:
            continue
        results = doc.get("results") if isinstance(doc, dict) else None
        if not isinstance(results, list):
            continue
        for pos, rec in enumerate(results):
            out.append((path, parts[0], parts[1], parts[2], pos, rec))
    return out


def text_of(v):
    """Text form of a scalar JSON value as the loader stores it."""
    if v is MISSING or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def number_of(v):
    if v is MISSING or v is None or isinstance(v, bool):
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x
