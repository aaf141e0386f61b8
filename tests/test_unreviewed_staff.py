"""Staff without a review are the same for any order of arrival and across restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plantilla.streaming import unreviewed_staff as u

# Made-up people: reviews on the first and last day that count, just outside, and none.
FIRST = dt.date(2025, 1, 1)
OFFSETS = {"a@x": [0], "b@x": [90], "c@x": [91], "d@x": [-1], "e@x": [], "f@x": [-1, 200], "g@x": [3, 3, 4], "h@x": [90, 200]}


def _review(email: str, day: int) -> tuple[str, str]:
    late_that_day = dt.datetime(2025, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return f"{int(late_that_day.timestamp()):08x}{random.getrandbits(64):016x}", email


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_restart_gives_the_same_rows(spark, tmp_path, seed):
    random.seed(seed)
    staff = [(e, FIRST, "IT") for e in OFFSETS] + [("e@x", FIRST, "IT"), (None, FIRST, None)]
    # their 90th day is 109 and 110 days after the first one, and 110 is the latest day of a review
    staff += [("e@x", FIRST + dt.timedelta(days=19), None), ("e@x", FIRST + dt.timedelta(days=20), "IT")]
    reviews = [_review(e, d) for e, days in OFFSETS.items() for d in days if d < 200] + [_review("z@x", 110)]
    random.shuffle(staff)
    random.shuffle(reviews)
    job = u.UnreviewedStaff(str(tmp_path / "job"), lateness_days=400)
    published, reviewed = str(tmp_path / "published"), str(tmp_path / "reviewed")
    for i in range(2):
        spark.createDataFrame(staff[i::2], u._PUBLISHED).coalesce(1).write.mode("append").parquet(published)
        spark.createDataFrame(reviews[i::2], u._REVIEWED).coalesce(1).write.mode("append").parquet(reviewed)
        u.start(spark, published, reviewed, job).awaitTermination()
    assert u.read_result(spark, job).isEmpty()
    u.close(spark, dt.datetime(2025, 1, 1) + dt.timedelta(days=110), job)
    u.start(spark, published, reviewed, job).awaitTermination()

    found = sorted((str(r.email), (r.fecha_publicacion - FIRST).days) for r in u.read_result(spark, job).collect())
    assert found == [("None", 0), ("c@x", 0), ("d@x", 0), ("e@x", 0), ("e@x", 19), ("f@x", 0)]


def test_rows_are_reported_as_time_moves_on_and_once(spark, tmp_path):
    """What waits is kept in files, so a stop between two batches or a replay of one changes nothing."""
    job = u.UnreviewedStaff(str(tmp_path / "job"), lateness_days=10)

    def batch(n: int, staff: list[tuple], reviews: list[tuple]) -> list[tuple]:
        rows = u.arrivals(spark.createDataFrame(staff, u._PUBLISHED), spark.createDataFrame(reviews, u._REVIEWED), spark.createDataFrame([], u._CLOCK))
        u.decide_batch(rows, n, job)
        return sorted((r.email, (r.fecha_publicacion - FIRST).days) for r in u.read_result(spark, job).collect())

    def day(n: int) -> dt.date:
        return FIRST + dt.timedelta(days=n)

    # made-up people; the 90th day of the first publication is decided after day 100
    assert batch(0, [("a@x", day(0), "IT"), ("b@x", day(0), "IT")], [_review("z@x", 100)]) == []
    assert batch(1, [("a@x", day(100), "IT")], [_review("b@x", 90)]) == []
    second = [("a@x", day(101), "IT")], [_review("z@x", 101)]
    assert batch(2, *second) == [("a@x", 0)]
    assert batch(2, *second) == [("a@x", 0)]
    assert batch(3, [("a@x", day(250), "IT")], [_review("a@x", 191), _review("z@x", 250)]) == [("a@x", 0), ("a@x", 100)]
