"""A small hand-worked event set with known answers, made up for the tests.

Event n has actor (n, 'u<n>'); events 1 and 2 belong to organisation
(100, 'acme').  Batch 2 arrives later: one row on the high-water day, one on
a new day and one late row for an earlier day.
"""

from __future__ import annotations

import datetime as dt

from repopulse import schemas

# id, type, created_at, repo id, repo name, batch
EVENTS = [
    ("1", "CreateEvent", "2020-03-10 00:00:00", 10, "a/x", 1),
    ("2", "CreateEvent", "2020-03-10 12:00:00", 10, "a/x", 1),
    ("3", "PushEvent", "2020-03-10 13:00:00", 20, "b/y", 1),
    ("4", "CreateEvent", "2020-03-10 23:59:59", 30, "c/z", 1),
    ("5", "CreateEvent", "2020-03-11 00:00:00", 20, "b/y", 1),
    ("6", "WatchEvent", "2020-03-11 01:00:00", 10, "a/x", 1),
    ("7", "CreateEvent", "2020-03-11 02:00:00", 10, "a/x2", 1),
    ("8", "CreateEvent", "2020-03-11 03:00:00", 40, "A/X", 1),
    ("9", "CreateEvent", "2020-03-11 04:00:00", None, "d/w", 1),
    ("10", "CreateEvent", "2020-03-11 20:00:00", 30, "c/z", 2),
    ("11", "CreateEvent", "2020-03-12 08:00:00", 10, "a/x", 2),
    ("12", "CreateEvent", "2020-03-10 05:00:00", 20, "b/y", 2),
]

LANGUAGES = [
    ("a/x", ["Python", "C"]),
    ("b/y", ["Python"]),
    ("c/z", []),
    ("d/w", ["Rust"]),
    ("e/v", None),
    ("f/u", [None]),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def archive_events(spark, batches=(1, 2)):
    rows = []
    for id_, type_, ts, repo_id, repo_name, batch in EVENTS:
        if batch not in batches:
            continue
        n = int(id_)
        org = (100, "acme") if n in (1, 2) else None
        hour_file = f"{ts[:10]}-{int(ts[11:13])}.json.gz" if batch == 1 else f"2020-03-12-{n}.json.gz"
        rows.append((id_, type_, _ts(ts), (repo_id, repo_name), org, (n, f"u{n}"), "{}", True, hour_file))
    return spark.createDataFrame(rows, schemas.ARCHIVE_EVENTS)


def repo_langs(spark):
    rows = [(name, None if langs is None else [(lang, 1) for lang in langs]) for name, langs in LANGUAGES]
    return spark.createDataFrame(rows, schemas.REPO_LANGS)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
