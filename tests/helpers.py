"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import math


def norm(v, digits: int = 6):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def canon(rows, digits: int = 6):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def diff(a, b, limit: int = 3):
    ca, cb = canon(a), canon(b)
    return [r for r in ca if r not in cb][:limit], [r for r in cb if r not in ca][:limit]
