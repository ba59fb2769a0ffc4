"""Test that streams produce the same results after a restart and with out-of-order rows."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filmfold.jobs.dated_table import DatedTable, checkpoint_with_days
from filmfold.jobs.ingest import read_catalog
from filmfold.jobs.redelivery import admit_votes
from filmfold.operators.sessions import prefilter_by_time_bucket, voting_sessions
from filmfold.operators.votes import with_status
from filmfold.plans import streams
from filmfold.scale.limits import BROADCAST_BYTES
from filmfold.sources import tables
from filmfold.sources.inputs import stream_input
from filmfold.sources.tables import Table
from filmfold.streaming.sessions import SearchToVoteStream, VotingSessionStream
from filmfold.streaming.votes import LatestVotesStream
from tests.samples import START
from tests.support import (
    assert_matches_definition,
    frame,
    get_physical_plan,
    recorded_plans,
    rows,
    stop_at_write,
)

# Maps each stream to the sequence number of the last write in its second micro-batch.
FAILURE_POINTS = {
    streams.stream_catalog: 9,
    streams.stream_vote_intake: 5,
    streams.stream_daily_ratings: 5,
    streams.stream_latest_votes: 5,
    streams.stream_voting_sessions: 5,
    streams.stream_search_answers: 3,
    streams.stream_recommend_answers: 5,
    streams.stream_predict_answers: 3,
    streams.stream_search_to_vote: 8,
}


def create_votes_df(spark, *minute_offsets):
    vote_times = [
        (offset, START + timedelta(minutes=offset)) for offset in minute_offsets
    ]
    return frame(
        spark,
        [(vote_id, 1, "01", 8, ts, ts) for vote_id, ts in vote_times],
        "vote_feed",
    )


@pytest.mark.parametrize(("query", "write"), FAILURE_POINTS.items())
def test_stream_resumes_from_checkpoint_after_failure(
    spark, awkward_dir, output, query, write
):
    with stop_at_write(write):
        query(spark, awkward_dir, output)
    (commits_dir,) = Path(output).glob("*/checkpoint/commits")
    assert [commit.name for commit in commits_dir.glob("[0-9]")] == ["0"]
    assert_matches_definition(
        query(spark, awkward_dir, output), query.__name__, awkward_dir
    )
    assert len(list(commits_dir.glob("[0-9]"))) == 3


def test_late_vote_merges_sessions_across_midnight(spark, output):
    job = VotingSessionStream(spark, output)
    job.store(create_votes_df(spark, -100, -40, 0), "first")
    assert job.read().count() == 3
    for _ in range(2):
        job.store(create_votes_df(spark, -70, -40), "second")
    expected = [(START - timedelta(minutes=100), 3, 1), (START, 1, 1)]
    assert rows(job.read(), "started_at", "n_votes", "n_movies") == expected


def test_late_search_matches_stored_votes(spark, catalog, output):
    searches_df = frame(spark, [(7, START, 1, "TRAIN")], "search_log")
    job = SearchToVoteStream(catalog, output)
    job.store(
        job.interleave(searches_df.limit(0), create_votes_df(spark, -1, 0, 30, 31)),
        "votes",
    )
    job.store(job.interleave(searches_df, create_votes_df(spark, 30)), "search")
    assert rows(job.read(), "search_id", "vote_id", "seconds_after") == [
        (7, 0, 0),
        (7, 30, 1800),
    ]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    stream_df = stream_input(
        spark, str(tmp_path / "inbox"), "vote_feed", files_per_batch=1
    )
    assert LatestVotesStream(spark, output).drain(stream_df).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_single_day_batch_prunes_other_date_partitions(spark, output):
    table = DatedTable(spark, output)
    minute_offsets = [1440 * day + n for day in range(4) for n in range(60)]
    admit_votes(table, create_votes_df(spark, *minute_offsets), "old")
    batch = checkpoint_with_days(
        admit_votes(table, create_votes_df(spark, 1440, 1999), "new")
    )
    assert batch.n_rows == 1
    assert spark.read.parquet(*table.on_days(batch).inputFiles()).count() == 61


def test_small_batches_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    table = DatedTable(spark, output)
    for n in (1, 2, 3, 4, 5, 2):
        assert rows(
            admit_votes(table, create_votes_df(spark, 1, n), f"batch-{n}"), "vote_id"
        ) == [(n,)]
    assert rows(table.read(), "vote_id") == [(n,) for n in range(1, 6)]
    assert len(table.current_folders()) == 2


def test_extending_long_session_does_not_rescan_its_votes(spark, output):
    # The session ends just before midnight, and the new vote is cast just after.
    ts = F.col("rated_at") - F.make_dt_interval(
        secs=F.col("vote_id").cast("decimal(18, 6)")
    )
    votes_df = create_votes_df(spark, -60).withColumn(
        "vote_id", F.explode(F.expr("sequence(1L, 50000L)"))
    )
    job = VotingSessionStream(spark, output)
    job.store(votes_df.withColumns({"rated_at": ts, "received_at": ts}), "long")
    with recorded_plans() as plans:
        job.store(create_votes_df(spark, -59), "one")
    assert not any("add.long" in plan for plan in plans)
    assert rows(job.read(), "n_votes", "n_movies") == [(50_001, 1)]


def test_multiple_streams_share_output_folder(spark, awkward_dir, output):
    queries = (
        streams.stream_daily_ratings,
        streams.stream_latest_votes,
        streams.stream_catalog,
    )
    for query in queries:
        assert_matches_definition(
            query(spark, awkward_dir, output), query.__name__, awkward_dir
        )
    assert_matches_definition(read_catalog(spark, output), "catalog_build", awkward_dir)
    quarantine_df = Table(spark, f"{output}/catalog_stream/quarantine").read()
    totals_df = quarantine_df.groupBy("source", "raw_line", "reason").agg(
        F.expr("sum(n_lines) n_lines")
    )
    assert_matches_definition(totals_df, "malformed_lines", awkward_dir)


def test_titles_are_joined_only_to_votes_near_search_time(spark, catalog, output):
    searches_df = frame(spark, [(7, START, 1, "TRAIN")], "search_log")
    job = SearchToVoteStream(catalog, output)
    votes_df = create_votes_df(spark, *range(0, 6000, 20))
    job.store(job.interleave(searches_df, votes_df), "all")
    assert rows(job.read(), "vote_id") == [(0,), (20,)]
    assert "title" not in Table(spark, f"{job.folder}/votes").read().columns
    assert rows(prefilter_by_time_bucket(searches_df, votes_df)[1], "vote_id") == [
        (0,),
        (20,),
        (40,),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_in_order_votes_are_not_rebalanced_by_day(spark, output):
    minute_offsets = range(0, 12_000, 60)
    with recorded_plans() as plans:
        stored_df = admit_votes(
            DatedTable(spark, output),
            create_votes_df(spark, *minute_offsets, 60),
            "first",
        )
    assert rows(stored_df, "vote_id") == [(offset,) for offset in minute_offsets]
    assert not any("REBALANCE" in plan for plan in plans)


@pytest.mark.usefixtures("no_broadcast")
def test_sessionization_shuffles_at_most_once_without_user_skew(spark):
    sessions_df = voting_sessions(create_votes_df(spark, 0, 30, 61))
    assert get_physical_plan(sessions_df).count("Exchange") <= 1
    assert rows(sessions_df, "n_votes") == [(1,), (2,)]
    assert rows(
        voting_sessions(create_votes_df(spark, *range(70), 200)), "n_votes"
    ) == [(1,), (70,)]


@pytest.mark.usefixtures("no_broadcast")
def test_large_movie_lookup_does_not_shuffle_votes(spark):
    spark.conf.set(BROADCAST_BYTES, 1_000)
    movies_df = spark.range(500).selectExpr("string(id) AS movie_id", "1 AS n_listings")
    votes = [
        (n, 1, movie_id, 8, START, START)
        for n, movie_id in enumerate(["7", "07", None])
    ]
    status_df = with_status(frame(spark, votes, "vote_feed"), movies_df)
    assert "hashpartitioning" not in get_physical_plan(status_df)
    expected = ["accepted", "unknown_movie", "missing_field"]
    assert rows(status_df, "vote_id", "status") == list(enumerate(expected))
