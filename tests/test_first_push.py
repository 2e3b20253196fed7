"""Time to the first push, from made-up events that arrive in several batches."""

import datetime as dt

from repopulse import schemas
from repopulse.streaming import facts, first_push

CREATED, BRANCH = '{"ref_type": "repository"}', '{"ref_type": "branch", "x": {"ref_type": "repository"}}'


def _events(spark, *rows):
    """(type, day of March or None, repository, payload)"""
    return spark.createDataFrame(
        [(str(i), kind, d and dt.datetime(2020, 3, d), (repo, "a/x"), None, None, payload, True, "")
         for i, (kind, d, repo, payload) in enumerate(rows)],
        schemas.ARCHIVE_EVENTS,
    )


def test_late_events_correct_the_answer(spark, workdir):
    source, moments, checkpoint = (f"{workdir}/{n}" for n in ("source", "moments", "checkpoint"))
    assert first_push.read_first_pushes(spark, moments).collect() == []

    def arrive(*rows):
        _events(spark, *rows).write.mode("append").parquet(source)
        first_push.start_first_pushes(facts.event_stream(spark, source), moments, checkpoint).awaitTermination()
        found = first_push.read_first_pushes(spark, moments, dt.timedelta(days=10)).collect()
        assert all(r.seconds_to_push == (r.first_push and (r.first_push - r.creation_time).total_seconds()) for r in found)
        return {r.repo_id: (r.creation_time.day, r.first_push and r.first_push.day) for r in found}

    assert arrive(("PushEvent", 4, 1, None), ("PushEvent", 9, 1, None), ("CreateEvent", 5, 1, CREATED),
                  ("CreateEvent", 1, 2, CREATED), ("PushEvent", 12, 2, None)) == {1: (5, 9), 2: (1, None)}
    # An earlier creation makes the earlier push count; the limit itself is included.
    assert arrive(("CreateEvent", 3, 1, CREATED), ("CreateEvent", 3, 1, CREATED), ("PushEvent", 11, 2, None),
                  ("CreateEvent", 1, 3, BRANCH), ("CreateEvent", 1, 4, "[]"), ("CreateEvent", None, 5, CREATED),
                  ("CreateEvent", 1, None, CREATED), ("CreateEvent", 2, 6, "{")) == {1: (3, 4), 2: (1, 11)}
