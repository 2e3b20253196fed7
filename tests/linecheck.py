"""A plain-Python statement of which archive lines are loadable, used to
check the Spark classification line by line."""

from __future__ import annotations

import datetime as dt
import json


def _timestamp(value) -> bool:
    if not isinstance(value, str):
        return False
    try:
        dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def _integral(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def reason(line: str) -> str | None:
    if line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if "type" not in obj:
        return "no_type"
    if obj["type"] is None:
        return "null_type"
    bad = obj.get("id") is not None and not isinstance(obj["id"], str)
    bad = bad or (obj.get("created_at") is not None and not _timestamp(obj["created_at"]))
    for record in ("repo", "org", "actor"):
        inner = obj.get(record)
        if isinstance(inner, dict) and inner.get("id") is not None and not _integral(inner["id"]):
            bad = True
    return "bad_field" if bad else None
