"""Profile operators whose way of counting depends on how often a track was played."""

from __future__ import annotations

import pytest

from listenlab.operators import profile
from tests.oracle import duck


@pytest.mark.parametrize("exact_plays", [0, 20, 10_000])
def test_listeners_are_near_and_small_audiences_exact(spark, odd, sf0001, exact_plays):
    for base in (odd, sf0001):
        found = profile.approx_distinct_listeners(spark.read.parquet(f"{base}/listens.parquet"), exact_plays=exact_plays).collect()
        want = {t: (n, plays) for t, n, plays in duck(base).sql(
            "SELECT track_id, count(DISTINCT user_id), count(*) FROM listens WHERE track_id IS NOT NULL GROUP BY track_id").fetchall()}
        assert len(found) == len(want)
        for r in found:
            listeners, plays = want[r["track_id"]]
            assert r["plays"] == plays
            assert r["listeners_est"] == (listeners if listeners <= 100 else pytest.approx(listeners, rel=0.05))


def test_few_listeners_with_many_plays_are_counted_exactly(spark):
    listens = spark.range(30_000).selectExpr("'a' AS track_id", "concat('u', id % 97) AS user_id")
    assert [tuple(r) for r in profile.approx_distinct_listeners(listens).collect()] == [("a", 97, 30_000)]
    assert profile.approx_distinct_listeners(listens.limit(0)).count() == 0
