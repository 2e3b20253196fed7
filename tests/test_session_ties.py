"""Events of the same time belong to one session, in whatever order they come."""

import datetime as dt

from repopulse.operators.sessions import actor_sessions
from repopulse.schemas import RAW_EVENTS


def test_tied_times_share_a_session(spark):
    start = dt.datetime(2020, 3, 1, 12)
    # 40 repositories at each time; the third time opens a new session.
    times = [start, start + dt.timedelta(minutes=10), start + dt.timedelta(minutes=55)]
    rows = [
        {"id": f"{i}-{k}", "type": "PushEvent", "created_at": at, "repo": {"id": k, "name": f"a/{k}"},
         "actor": {"id": 1, "login": "a"}, "public": True, "source_file": "2020-03-01-12.json.gz"}
        for i, at in enumerate(times) for k in range(40)
    ]
    names = RAW_EVENTS.fieldNames()
    events = spark.createDataFrame([{k: v for k, v in r.items() if k in names} for r in rows], RAW_EVENTS)
    found = sorted((r.session_start, r.session_end, r.events, r.repos) for r in actor_sessions(events).collect())
    assert found == [(times[0], times[1], 80, 40), (times[2], times[2], 40, 40)]
