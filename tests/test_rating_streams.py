"""Streams of rating files that feed one table from several sources."""

from __future__ import annotations

from tablelearn.sources.files import RATINGS_SCHEMA
from tablelearn.streaming import ratings as S


def test_a_second_source_adds_its_rows_and_a_restart_none(spark, tmp_path):
    rows = [(1, 10, 4.0, 100), (2, 10, 3.0, 90_000), (3, 11, 5.0, 200), (4, 12, 1.0, 100_000)]
    for i, part in enumerate((rows[:2], rows[2:])):
        spark.createDataFrame(part, RATINGS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/source{i}")
    for i in (0, 1, 0, 1):
        source, checkpoint = f"{tmp_path}/source{i}", f"{tmp_path}/checkpoint{i}"
        clean = S.ingest_rating_stream(spark, source, f"{tmp_path}/clean", f"{checkpoint}/a")
        latest = S.stream_current_ratings(spark, source, f"{tmp_path}/latest", f"{checkpoint}/b")
        daily = S.stream_daily_counts(spark, source, f"{tmp_path}/daily", f"{checkpoint}/c")
    assert sorted((r.user_id, r.rating) for r in clean.collect()) == [(u, x) for u, _, x, _ in rows]
    assert sorted((r.user_id, r.rating) for r in latest.collect()) == [(u, x) for u, _, x, _ in rows]
    assert sorted(r.ratings for r in daily.collect()) == [2, 2]
