"""Streaming jobs over tables split into files: restart neither repeats nor loses output."""

from __future__ import annotations

import glob
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq

from quarry.plans import corpus, movies, streams
from quarry.streaming import daily_ratings
from quarry.streaming.sessions import closed_sessions
from tests.oracle import assert_same_bag, duck


def split_table(src_root: str, dst_root: str, name: str, parts: int, order: str) -> list[str]:
    """Write table ``name`` as a folder of ``parts`` files in ``order``; return the file paths."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(dst_root, f"staged-{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    os.makedirs(os.path.join(dst_root, f"{name}.parquet"), exist_ok=True)
    return staged


def release(dst_root: str, name: str, staged: list[str], upto: int) -> None:
    """Make the first ``upto`` staged files visible to the stream (atomic renames)."""
    for i, path in enumerate(staged[:upto]):
        target = os.path.join(dst_root, f"{name}.parquet", f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            os.rename(path, target)


def test_rating_counts_resume_without_double_counting(spark, sf01, scratch):
    root = os.path.join(scratch, "data")
    os.makedirs(root)
    staged = split_table(sf01, root, "movie_ratings", 3, "rated_at")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for upto in (1, 3):
        release(root, "movie_ratings", staged, upto)
        got = streams.rating_counts_stream(spark, root, out=out, checkpoint=ckpt, max_files_per_trigger=1)
    # a restart with no new files changes nothing
    got = streams.rating_counts_stream(spark, root, out=out, checkpoint=ckpt)
    expected = movies.movie_popularity(spark, sf01)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_word_counts_resume(spark, sf01, scratch):
    root = os.path.join(scratch, "data")
    os.makedirs(root)
    staged = split_table(sf01, root, "corpus_lines", 2, "line_no")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for upto in (1, 2):
        release(root, "corpus_lines", staged, upto)
        got = streams.word_count_stream(spark, root, out=out, checkpoint=ckpt)
    expected = corpus.word_count_normalized(spark, sf01)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_a_continuous_job_picks_up_new_files_until_stopped(spark, sf001, scratch):
    root, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    os.makedirs(root)
    staged = split_table(sf001, root, "movie_ratings", 2, "rated_at")
    release(root, "movie_ratings", staged, 1)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(streams.rating_counts_stream, spark, f"file://{root}", out=out, every_s=1)
        try:
            for batch in (0, 1):
                release(root, "movie_ratings", staged, batch + 1)
                until = time.monotonic() + 60
                while not os.path.exists(f"{out}/_checkpoint/commits/{batch}"):
                    assert time.monotonic() < until and not job.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        got = job.result(60)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, movies.movie_popularity(spark, sf001).collect()))


def test_a_single_file_streams_from_a_uri(spark, sf001, scratch):
    got = streams.rating_counts_stream(spark, f"file://{sf001}", out=scratch)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, movies.movie_popularity(spark, sf001).collect()))


def test_sessions_and_daily_ratings_are_whole_after_stops(spark, sf001, scratch):
    jobs = [
        (streams.posting_sessions_stream, "posts", "received_at", streams.POSTING_SESSIONS_SQL),
        (streams.click_conversions_stream, "events", "ts", streams.CLICK_CONVERSIONS_SQL),
        (streams.daily_movie_ratings, "movie_ratings", "rated_at", streams.DAILY_RATINGS_SQL),
    ]
    for job, table, order, sql in jobs:
        root = os.path.join(scratch, table)
        os.makedirs(root)
        staged = split_table(sf001, root, table, 4, order)
        for upto in (1, 3, 4, 4):
            release(root, table, staged, upto)
            got = job(spark, root, out=os.path.join(scratch, f"{table}-out"), max_files_per_trigger=1)
        assert_same_bag(duck(sf001), got, sql)


def test_late_posts_join_sessions(spark):
    """Posts of one author at made-up minutes; the session state is also used on a plain table."""
    at = lambda minute: datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)
    rows = [(1, 7, at(0)), (2, 7, at(60)), (3, 7, at(30)), (3, 7, at(31)), (4, 7, at(90.001)), (5, 8, at(15))]
    got = closed_sessions(spark.createDataFrame(rows, "post_id bigint, author_id bigint, posted_at timestamp"))
    assert sorted((r.author_id, r.session_end - r.session_start, r.n_posts) for r in got.collect()) == [
        (7, timedelta(0), 1), (7, timedelta(minutes=60), 3), (8, timedelta(0), 1)
    ]


def modified(folder: str) -> dict[str, int]:
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_a_second_delivery_changes_no_day_and_leaves_other_days_alone(spark, scratch):
    day = lambda d, hour=12: datetime(2025, 3, d, hour, tzinfo=timezone.utc)
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
    first = [(1, 5, 4.0, day(1)), (1, 5, 4.0, day(1)), (2, 5, 2.0, day(1)), (1, 5, 1.0, day(2)), (3, 5, None, day(2))]
    daily_ratings.add_delivery(spark.createDataFrame(first, schema), scratch, 0)
    before, rows = modified(f"{scratch}/daily"), sorted(map(tuple, daily_ratings.read_daily(spark, scratch).collect()))
    assert rows == [(5, date(2025, 3, 1), 2, 3.0), (5, date(2025, 3, 2), 1, 1.0)]
    again = [(2, 5, 2.0, day(1)), (9, 5, 3.0, day(1, 3))]
    daily_ratings.add_delivery(spark.createDataFrame(again, schema), scratch, 1)
    rows = sorted(map(tuple, daily_ratings.read_daily(spark, scratch).collect()))
    assert rows == [(5, date(2025, 3, 1), 3, 3.0), (5, date(2025, 3, 2), 1, 1.0)]
    after = modified(f"{scratch}/daily")
    assert {p for p in before if p in after} == {p for p in before if "2025-03-02" in p}
    daily_ratings.add_delivery(spark.createDataFrame([], schema), scratch, 2)
    assert modified(f"{scratch}/daily") == after
