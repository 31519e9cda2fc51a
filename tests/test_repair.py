"""Repaired satellite histories."""

from datetime import datetime

from sparkvault.operators.repair import repair_history

SCHEMA = "kh string, ah_checksum string, ai_current_flag int, ad_load_ts timestamp"


def test_repair_drops_repeats_keeps_one_current_version_and_is_stable(spark):
    day = lambda n: datetime(2026, 1, n)
    rows = [
        ("A", "x", 1, day(1)), ("A", "x", 0, day(1)), ("A", "x", 0, day(2)), ("A", "y", 0, day(3)), ("A", "x", 0, day(4)),
        ("B", "x", 0, day(1)),
        ("C", None, 1, day(1)), ("C", None, 1, day(2)),
        (None, "x", 1, day(1)),
    ]
    once = repair_history(spark.createDataFrame(rows, SCHEMA), ["kh"])
    assert sorted((r.kh, r.ad_load_ts.day, r.ah_checksum, r.ai_current_flag) for r in once.collect()) == [
        ("A", 1, "x", 0), ("A", 3, "y", 0), ("A", 4, "x", 1), ("B", 1, "x", 0), ("C", 1, None, 0), ("C", 2, None, 1)
    ]
    assert sorted(map(str, repair_history(once, ["kh"]).collect())) == sorted(map(str, once.collect()))
