"""Generate small synthetic input tables that cover edge cases.

The data is skewed: one user has a third of the events and a multi-day session. It also includes
tied timestamps, gaps on either side of the inactivity timeout, visits that cross midnight and a
daylight saving time transition, and timestamps on the minimum and maximum supported dates.
"""

import json
import random
from datetime import date, datetime, timedelta

from footfall.schemas import EVENT_FIELDS, FUNNEL_STAGES
from tests.support import at, make_event, write_inputs

USERS = [
    "ann",
    "ann ",
    "ANN",
    "änn",
    "ann_1",
    "",
    "\U0001fa81",
    "￮",
    "bo",
    "cy",
    "di",
    "ed",
]
EVENT_GAPS_SECONDS = [
    0,
    0,
    1,
    1,
    5,
    30,
    59,
    60,
    299,
    300,
    301,
    600,
    900,
    1799,
    1800,
    1801,
    3600,
]
VISIT_START_TIMES = [
    "02-10 09:00",
    "02-21 23:40",
    "02-28 23:40",
    "03-03 23:30",
    "03-09 01:50",
]
PAGES = [
    *["/home"] * 6,
    *[
        f"/product/{suffix}"
        for suffix in ("1", "01", "10", "2", "3 ", "4#top", "5?x=1", "6", "7")
    ],
    *[
        f"/category/{name}"
        for name in ("kites", "kites?page=2", "Kites", "crêpes/", "")
    ],
    *[f"/search?q={term}" for term in ("red+kite", "+RED++Kite+&s=1", "CAF%C3%89")],
    *[f"/search?q={term}" for term in ("%C3", "9%", "+")],
    *[
        "/cart",
        "/PRODUCT/1",
        "https://shop.example/product/1",
        "bought",
        "start",
        "",
        None,
        None,
    ],
]
INVALID_TIMESTAMPS = [
    "",
    "2025-02-30T10:00:00Z",
    "2025-03-09T24:00:00Z",
    "2025-03-09T10:00:00.250Z",
    "2025-03-09T10:00:00+02:00",
    "2025-3-9T10:00:00Z",
    " 2025-03-09T10:00:00Z",
]
MALFORMED_LINES = [
    "",
    "  \t",
    "{}",
    "null",
    "7",
    "<p>busy</p>",
    '{"event_id":',
    "{'event_id': 'x'}",
]


def write(output_dir, seed=0):
    """Write the tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    processed_events = _generate_processed_events(rng)
    recent_events = [
        row for row in processed_events if not row["dt"] or row["dt"].year == 2025
    ]
    deliveries = _generate_deliveries(rng, recent_events)
    return write_inputs(
        output_dir,
        processed_events=processed_events,
        raw_events=deliveries,
        landing_lines=_generate_landing_lines(rng, deliveries),
        stored_sessions=_generate_stored_sessions(rng, recent_events),
        stored_daily_metrics=_generate_stored_daily_metrics(rng),
        erasure_requests=[
            {"user_id": user} for user in ("änn", "ann", "ann", "", None, "nobody")
        ],
    )


def _generate_event(rng, user, event_ts):
    event_type = rng.choices(FUNNEL_STAGES, [12, 4, 3, 2])[0]
    session_ids = [None, "", f"tag of {user}", f"tag {rng.randrange(2_000)}"]
    fields = {
        "event_id": f"{rng.getrandbits(48):x}",
        "session_id": rng.choice(session_ids),
    }
    return make_event(user, event_ts, event_type, rng.choice(PAGES), **fields)


def _generate_visit(rng, user, event_ts, num_events, gaps_seconds=EVENT_GAPS_SECONDS):
    events = []
    for _ in range(num_events):
        event_ts += timedelta(seconds=rng.choice(gaps_seconds))
        events.append(_generate_event(rng, user, event_ts))
    return events


def _generate_processed_events(rng):
    events = _generate_visit(
        rng, "kiosk", at("03-03 22:00"), 130, [0, 1, 600, 1799, 1800, 1800]
    )
    events += _generate_visit(rng, "kiosk", at("03-09 02:30"), 60, [0, 0, 0, 1])
    events += _generate_visit(rng, "bo", datetime(1969, 12, 31, 23, 50), 4, [299])
    events += _generate_visit(rng, "cy", datetime(1, 1, 1, 12), 2)
    events += _generate_visit(rng, "di", datetime(9999, 12, 31, 12), 2)
    for user in USERS:
        for start in VISIT_START_TIMES:
            events += _generate_visit(
                rng, user, at(start), rng.choice([0, 1, 3, 8, 16])
            )
    events += [
        _generate_event(rng, rng.choice(["kiosk", "ann", "lost"]), None)
        for _ in range(12)
    ]
    rng.shuffle(events)
    return events


def _generate_deliveries(rng, processed_events):
    def make_shifted_event(original, **overrides):
        event_ts = original["event_ts"] or at("03-09 03:00")
        event_ts += timedelta(
            seconds=rng.choice([-86_400, -1_801, -900, -1, 0, 0, 1, 900, 1_800])
        )
        return {**_generate_event(rng, original["user_id"], event_ts), **overrides}

    rows = [
        row
        for user in USERS
        for row in _generate_visit(rng, user, at("03-09 23:00"), 12)
    ]
    rows += [make_shifted_event(row) for row in rng.sample(processed_events, 30)]
    for row in rng.sample(processed_events, 40) + rng.sample(rows, 40):
        rows.append(
            rng.choice([dict(row), make_shifted_event(row, event_id=row["event_id"])])
        )
    for row in rows:
        delay = rng.choice([-3_601, -3_600, 0, 2, 9, 3_600, 3_601])
        row["landed_at"] += timedelta(seconds=delay)
    for row, invalid_ts in zip(rng.sample(rows, 14), INVALID_TIMESTAMPS * 2):
        row["timestamp"] = invalid_ts
    for row, field in zip(rng.sample(rows, 30), EVENT_FIELDS * 5):
        row[field] = None
    for row, event_type in zip(rng.sample(rows, 3), ["CLICK", "click ", "scroll"]):
        row["event_type"] = event_type
    return rows + [make_event("cy", "03-09 23:10", event_id="retried")] * 100


def _generate_landing_lines(rng, deliveries):
    lines = []
    for row in deliveries:
        fields = {
            name: row[name] for name in rng.sample(EVENT_FIELDS, len(EVENT_FIELDS))
        }
        schema_drift = [
            {"user_id": 7},
            {"device": {"a": [1]}, "ok": True},
            {"User_Id": [1.5], "w": 2.5},
        ]
        line = json.dumps({**fields, **rng.choice(schema_drift + [{}] * 12)})
        mutated_lines = [line[:-1], line + line, f"[{line}]", line + " x", f"  {line} "]
        lines.append((row["landed_at"], rng.choice(mutated_lines + [line] * 40)))
    lines += [(at("03-09 02:30"), line) for line in MALFORMED_LINES]
    return [
        {
            "file_name": f"{landed_at:%Y%m%d%H}.json",
            "line_no": line_no,
            "landed_at": landed_at,
            "line": line,
        }
        for line_no, (landed_at, line) in enumerate(lines, start=1)
    ]


def _generate_stored_sessions(rng, processed_events):
    start_events = [row for row in processed_events if row["dt"] != date(2025, 2, 10)]
    start_events = rng.sample(start_events, 40) + _generate_visit(
        rng, "ann", at("01-31 22:00"), 25
    )
    sessions = []
    for row in start_events + [make_event("ann", None)] * 3:
        start = row["event_ts"]
        duration = rng.choice([-3_000, -5, 0, 0, 1, 60, 60, 600, 100_000])
        session_number = rng.randrange(30)
        padding = rng.choice(["", " "])
        session = {
            "derived_session_key": f"{row['user_id']}_{session_number}{padding}",
            "user_id": row["user_id"],
            "session_start": start,
            "session_end": start and start + timedelta(seconds=duration),
            "num_events": rng.randrange(6),
            "pages_viewed": rng.randrange(-1, 3),
            "converted": rng.randrange(2),
            "duration_seconds": rng.choice([duration] * 6 + [None, 7]),
            "dt": rng.choice([row["dt"]] * 6 + [None, date(2024, 12, 31)]),
        }
        sessions += [session] * rng.choice([1, 1, 1, 2])
    return sessions


def _generate_stored_daily_metrics(rng):
    def sample_metric(baseline):
        return rng.choice([baseline + rng.randrange(5)] * 25 + [None, 0, -1, 60, 9_000])

    days = [date(2024, 12, 20) + timedelta(days=rng.randrange(70)) for _ in range(90)]
    return [
        {
            "dt": day,
            "daily_active_users": sample_metric(50),
            "total_sessions": sample_metric(100),
            **{
                f"sessions_with_{s}": sample_metric(n)
                for s, n in zip(FUNNEL_STAGES, (90, 58, 20, 5))
            },
            "purchase_conversion_rate": 0.25,
        }
        for day in [*days, None, None]
    ]
