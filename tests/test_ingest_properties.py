"""Event validation against a plain-Python statement of the rules, on
generated payloads (all made up for the test, many deliberately broken)."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from eventide.plans import batch

from tables import log_rows, write_tables

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    base, zone = text[:19], text[19:]
    frac = ""
    if zone.startswith("."):
        digits = re.match(r"\.(\d+)", zone).group(1)
        frac, zone = digits, zone[1 + len(digits):]
    try:
        local = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    micros = int((frac + "000000")[:6]) if frac else 0
    offset = dt.timedelta(0)
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    instant = local + dt.timedelta(microseconds=micros) - offset
    return instant.replace(microsecond=instant.microsecond // 1000 * 1000)


def expected(payload):
    """(reason, fields) by the validation rules."""
    if payload is None or payload == "":
        return "malformed_json", None
    try:
        body = json.loads(payload)
    except ValueError:
        return "malformed_json", None
    if not isinstance(body, dict):
        return "not_object", None
    user = body.get("user_id")
    if user is None:
        return "missing_user_id", None
    if isinstance(user, bool) or not isinstance(user, (str, int, float)):
        return "bad_user_id", None
    ts = body.get("timestamp")
    if ts is None:
        return "missing_timestamp", None
    event_time = _instant(ts)
    if event_time is None:
        return "bad_timestamp", None
    dwell = body.get("dwell_time_ms")
    value = None
    if dwell is not None:
        if isinstance(dwell, bool):
            value = None
        elif isinstance(dwell, int):
            value = dwell
        elif isinstance(dwell, float):
            value = int(dwell)
        elif isinstance(dwell, str) and re.fullmatch(r"[+-]?[0-9]+", dwell):
            value = int(dwell)
        if value is None or not (-(2**31) <= value < 2**31):
            return "bad_dwell", None
    return None, {"user_id": str(user), "event_time": event_time, "dwell_time_ms": value}


def _payloads(n, seed):
    rnd = random.Random(seed)
    users = ["u1", " u2", "", 7, 12345678901, None, {"id": "x"}, ["a"], True]
    stamps = [
        "2024-01-01T10:00:00Z", "2024-01-01T10:00:00.5Z", "2024-01-01T10:00:00.123456789Z",
        "2024-01-01T15:30:00+05:30", "2024-01-01T06:00:00-04:00", "2024-02-30T10:00:00Z",
        "2024-01-01", "2024-01-01 10:00:00Z", "2024-01-01T10:00:00", "junk", 1704103200000, None,
    ]
    dwells = [5, 0, -3, 12.7, -12.7, "12", "+4", "12.5", "abc", 3000000000, 2147483647, None, True, [1]]
    out = []
    for _ in range(n):
        body = {}
        for key, choices in (("user_id", users), ("timestamp", stamps), ("dwell_time_ms", dwells)):
            if rnd.random() < 0.9:
                body[key] = rnd.choice(choices)
        body["event_type"] = rnd.choice(["view", "CLICK", " click", None])
        text = json.dumps(body)
        roll = rnd.random()
        if roll < 0.03:
            text = text[: len(text) // 2]
        elif roll < 0.05:
            text = "[" + text + "]"
        elif roll < 0.06:
            text = "null"
        out.append(text)
    return out


def test_ingest_matches_plain_rules(spark):
    payloads = _payloads(400, 11)
    folder = write_tables(spark, interaction_log=log_rows([(i, i, p) for i, p in enumerate(payloads)]))
    valid = {r["seq"]: r for r in batch.ingest_events(spark, folder).collect()}
    rejected = {r["seq"]: r["reason"] for r in batch.rejected_events(spark, folder).collect()}
    for seq, payload in enumerate(payloads):
        reason, fields = expected(payload)
        if reason is None:
            assert seq in valid, (payload, rejected.get(seq))
            got = valid[seq]
            assert got["dwell_time_ms"] == fields["dwell_time_ms"], payload
            assert got["event_time"] == fields["event_time"], payload
            assert got["user_id"] == fields["user_id"], payload
        else:
            assert rejected.get(seq) == reason, (payload, rejected.get(seq))
