"""Filling the parameters of the DuckDB statements kept beside each query."""

from __future__ import annotations

import datetime as dt

from storepulse.functions.dates import SQL_MAX_DATE, SQL_MIN_DATE, to_date


def _is_upper(key: str) -> bool:
    return key == "end" or key.endswith("_end") or key == "to_date"


def render(template: str, start=None, end=None, **params) -> str:
    """Fill ``{start}``, ``{end}`` and other named parameters of a statement.

    Date parameters become ISO dates; an open (None) lower bound becomes the
    earliest date and an open upper bound the latest, so the statement keeps
    its shape whatever the range.
    """
    params = {"start": start, "end": end, **params}
    values = {}
    for key, value in params.items():
        if value is None:
            values[key] = SQL_MAX_DATE if _is_upper(key) else SQL_MIN_DATE
        elif isinstance(value, (dt.date, dt.datetime)) or (isinstance(value, str) and value[:4].isdigit()
                                                            and len(value) >= 10 and value[4] == "-"):
            values[key] = to_date(value).isoformat()
        else:
            values[key] = value
    return template.format(**values)


def with_ctes(ctes: str, query: str) -> str:
    """Prefix ``query`` with the CTE list ``ctes`` (merging a leading WITH)."""
    q = query.lstrip()
    if q[:4].upper() == "WITH":
        return "WITH " + ctes + ",\n" + q[4:].lstrip()
    return "WITH " + ctes + "\n" + q
