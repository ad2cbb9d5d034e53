"""Which alert records are faulty, stated in plain Python to check the Spark jobs."""

from __future__ import annotations

import json

SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
MISSING = object()


def loads_exact(text):
    try:
        return True, json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return False, None


def failure(value):
    ok, rec = loads_exact(value)
    if not ok or not isinstance(rec, dict):
        return "RECORD_NOT_OBJECT"
    a = rec.get("alert_json", MISSING)
    if a is MISSING or a is None or a == "":
        return "VERDICT_MISSING"
    if isinstance(a, str):
        ok, a = loads_exact(a)
        if not ok:
            return "VERDICT_NOT_JSON"
    if not isinstance(a, dict):
        return "VERDICT_NOT_OBJECT"
    s = a.get("severity")
    if not isinstance(s, str) or s == "":
        return "NO_SEVERITY"
    return None


def conformance(value):
    ok, rec = loads_exact(value)
    if not ok or not isinstance(rec, dict):
        return None
    a = rec.get("alert_json", MISSING)
    if a is MISSING or a is None:
        return ["NOT_JSON"]
    if isinstance(a, str):
        ok, a = loads_exact(a)
        if not ok:
            return ["NOT_JSON"]
    if not isinstance(a, dict):
        return ["NOT_OBJECT"]
    p = []
    if a.get("severity") not in SEVERITIES or not isinstance(a.get("severity"), str):
        p.append("BAD_SEVERITY")
    if not isinstance(a.get("explanation", MISSING), str):
        p.append("NO_EXPLANATION")
    if not isinstance(a.get("recommended_action", MISSING), str):
        p.append("NO_ACTION")
    if set(a) - {"severity", "explanation", "recommended_action"}:
        p.append("EXTRA_KEYS")
    return sorted(p)
