"""Repositories related by their accounts, and ranked by influence.

All events here are made up for the test."""

import random

import duckdb
import pytest

from repopulse.reports import influence, related
from tests.helpers import assert_matches_sql, duck

SCHEMA = "repo struct<id: bigint>, actor struct<id: bigint>, type string"


def _events(spark, rows):
    return spark.createDataFrame([((r,), (a,), t) for r, a, t in rows], SCHEMA)


def _con(df, workdir):
    df.coalesce(1).write.parquet(f"{workdir}/events")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW archive_events AS SELECT * FROM read_parquet('{workdir}/events/*.parquet')")
    return con


@pytest.mark.parametrize("busy", [1, 4, 100])
def test_related_repositories_are_exact_with_busy_accounts(spark, workdir, busy):
    rng = random.Random(7)
    rows = [(rng.randrange(60), int(rng.paretovariate(0.7)) % 40, "PushEvent") for _ in range(250)]
    # One account is active in many repositories that nobody else touches.
    rows += [(r, 1, "PushEvent") for r in range(100, 140)] + rows[:20] + [(None, 1, "PushEvent"), (1, None, None)]
    events = _events(spark, rows)
    assert_matches_sql(related.related_repositories(events, busy=busy), _con(events, workdir), related.RELATED_REPOSITORIES_SQL)


def test_related_repositories_of_the_tables(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_sql(related.related_repositories_job(spark, tables_dir), duck(tables_dir), related.RELATED_REPOSITORIES_SQL)


def _plain_scores(rows, damping=0.85):
    """The defining equations, applied until nothing moves."""
    nodes = sorted({r for r, _, _ in rows if r is not None})
    pairs = [p for p in rows if None not in p]
    endorsed = {}
    for r, a, t in pairs:
        if t in ("WatchEvent", "ForkEvent"):
            endorsed.setdefault(a, set()).add(r)
    workers = {}
    for r, a, t in pairs:
        if t == "PushEvent" and a in endorsed:
            workers.setdefault(r, set()).add(a)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        loose = sum(s for r, s in scores.items() if r not in workers)
        new = dict.fromkeys(nodes, (1 - damping + damping * loose) / len(nodes))
        for r, accounts in workers.items():
            for a in accounts:
                for target in endorsed[a]:
                    new[target] += damping * scores[r] / len(accounts) / len(endorsed[a])
        scores = new
    return scores


def _assert_scores(df, rows):
    got, want = {r.repo_id: r.score for r in df.collect()}, _plain_scores(rows)
    assert got.keys() == want.keys()
    assert all(abs(got[r] - want[r]) <= 1e-3 * want[r] for r in want)
    assert sum(got.values()) == pytest.approx(1)


def test_influence_solves_its_equations(spark):
    rng = random.Random(3)
    kinds = ["PushEvent", "WatchEvent", "ForkEvent", "IssuesEvent", None]
    rows = [(int(rng.paretovariate(0.6)) % 50, rng.randrange(40), rng.choice(kinds)) for _ in range(400)]
    # Two repositories that only endorse each other keep their score longest.
    rows += [(900, 91, "PushEvent"), (901, 91, "WatchEvent"), (901, 92, "PushEvent"), (900, 92, "ForkEvent")]
    rows += rows[:30] + [(None, 1, "PushEvent"), (77, None, "WatchEvent")]
    _assert_scores(influence.repo_influence(_events(spark, rows), slice_links=3), rows)


def test_influence_without_links_is_equal(spark):
    rows = [(1, 1, "PushEvent"), (2, 2, "WatchEvent"), (3, None, None)]
    _assert_scores(influence.repo_influence(_events(spark, rows)), rows)
    assert influence.repo_influence(_events(spark, [])).collect() == []


def test_influence_of_the_tables(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    rows = duck(tables_dir).execute("SELECT DISTINCT repo.id, actor.id, type FROM archive_events").fetchall()
    _assert_scores(influence.repo_influence_job(spark, tables_dir), rows)
