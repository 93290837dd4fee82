"""Machine time by area where areas change inside a segment and machines share an address."""

from datetime import date, datetime

from millstream.plans.effectiveness import machine_time_by_area


def test_segments_are_cut_where_the_area_changes(spark):
    at = lambda day, hour: datetime(2026, 3, day, hour)
    segments = [
        ("x", 1, at(1, 22), at(2, 2)),  # before any area for an hour, then over midnight into the next area
        ("x", 3, at(2, 0), at(2, 3)),  # a second machine at the same address
        ("x", 7, at(2, 3), None), ("x", 1, at(2, 4), at(2, 4)), ("unknown", 1, at(1, 0), at(2, 0)),
    ]
    versions = [(1, "x", "a", "2026-03-01 23:00:00"), (2, "x", "lost", "2026-03-02 01:00:00.000"), (3, "x", None, "2026-03-02 01:00:00.000"), (4, "x", "b", "no time"), (5, None, "b", "2026-03-01 00:00:00")]
    found = machine_time_by_area(
        spark.createDataFrame(segments, "ip string, state int, seg_start timestamp, seg_end timestamp"),
        spark.createDataFrame(versions, "version_id long, ip string, area string, update_time string"),
    )
    hour = 3_600_000
    assert {tuple(r) for r in found.collect()} == {
        ("a", date(2026, 3, 1), hour, hour, 0), ("a", date(2026, 3, 2), 2 * hour, hour, hour), (None, date(2026, 3, 2), 3 * hour, hour, 2 * hour),
    }
