"""Tests for batch job quarantining, failure recovery and idempotency."""

from datetime import timedelta
from pathlib import Path

import pytest

from filmfold.jobs import ingest
from filmfold.jobs.listing_history import ListingHistory
from filmfold.jobs.live_catalog import LiveCatalog
from filmfold.plans import catalog as queries
from filmfold.plans import inputs, predict, recommend, search
from filmfold.plans.serving import serve_current_catalog, serve_requests
from filmfold.sources.replay import replay_as_text_files
from filmfold.sources.tables import Table
from tests.samples import MOVIE_LINES, RATING_LINES, START
from tests.support import (
    assert_matches_definition,
    query_definition,
    frame,
    rows,
    stop_at_write,
    write_inputs,
)


def test_interrupted_build_leaves_no_partial_catalog(
    spark, awkward_dir, small_dir, output
):
    queries.catalog_build(spark, small_dir, output)
    with stop_at_write(2):
        queries.catalog_build(spark, awkward_dir, output)
    assert_matches_definition(
        ingest.read_catalog(spark, output), "catalog_build", small_dir
    )

    queries.catalog_build(spark, awkward_dir, output)
    assert_matches_definition(
        ingest.read_catalog(spark, output), "catalog_build", awkward_dir
    )
    assert_matches_definition(
        Table(spark, f"{output}/quarantine").read(), "malformed_lines", awkward_dir
    )


def test_strict_build_writes_only_quarantine_on_malformed_input(
    spark, awkward_dir, output
):
    files = [
        replay_as_text_files(spark, awkward_dir, name)
        for name in ("movie_lines", "rating_lines")
    ]
    with pytest.raises(ingest.MalformedLinesError):
        ingest.store_catalog(spark, *files, output, strict=True)
    assert Table(spark, f"{output}/quarantine").exists()
    assert not Table(spark, f"{output}/catalog").exists()


def test_merge_votes_counts_each_vote_exactly_once(spark, small_dir, output):
    live_catalog = LiveCatalog(spark, output)
    live_catalog.load(inputs.movies(spark, small_dir), inputs.ratings(spark, small_dir))
    for write_number in (1, 2, 3):
        votes = [(n, 1, "07", n, START, START) for n in range(1, write_number + 1)]
        batch = frame(spark, votes * 2, "vote_feed")
        with stop_at_write(write_number):
            live_catalog.merge_votes(batch, f"day-{write_number}")
        LiveCatalog(spark, output).merge_votes(batch, f"day-{write_number}")
    live_catalog.merge_votes(batch, "day-3")
    live_catalog.merge_votes(batch, "sent-again")
    merged = rows(
        live_catalog.read("new_votes"),
        "movie_id",
        "rating_count",
        "avg_rating",
        "new_votes",
    )
    assert merged[-2:] == [("07", 3, 2.0, 3), ("08", 2, 7.5, 0)]


def test_out_of_order_edit_does_not_overwrite_newer_edit(spark, small_dir, output):
    later = START + timedelta(days=1)
    newer = [(1, later, "delete", "01"), (2, later, "upsert", "02::New (2001)::Drama")]
    older = [(3, START, "upsert", MOVIE_LINES[0]), (4, START, "delete", "02")]
    older.append((5, later, "?", "03"))
    live_catalog = LiveCatalog(spark, output)
    live_catalog.load(inputs.movies(spark, small_dir), inputs.ratings(spark, small_dir))
    for edits, batch_id in ((newer, "newer"), (older, "older"), (older, "older")):
        live_catalog.merge_edits(frame(spark, edits, "movie_edits"), batch_id)
    listings = rows(live_catalog.read("edit_id"), "movie_id", "title", "edit_id")
    assert listings[:2] == [("02", "new", 2), ("03", "last train home", None)]
    assert rows(live_catalog.quarantine.read(), "edit_id", "reason") == [
        (5, "unknown_kind")
    ]


def test_serving_resumes_without_duplicate_writes(spark, awkward_dir, output):
    with stop_at_write(4):
        serve_requests(spark, awkward_dir, output)
    assert_matches_definition(
        serve_requests(spark, awkward_dir, output), "serve_requests", awkward_dir
    )
    assert Table(spark, f"{output}/catalog").next_number() == 2
    for kind in ("search", "predict"):
        answers = Table(spark, f"{output}/{kind}_answers").read()
        assert_matches_definition(answers, f"{kind}_batch", awkward_dir)


def test_serving_rerun_processes_only_new_requests(spark, tmp_path, output):
    requests = [(1, START, "thing"), (2, START, "unseen"), (3, START, "song")]
    files = {"movie_lines": MOVIE_LINES, "rating_lines": RATING_LINES}
    for count in (2, 3):
        data_dir = write_inputs(
            tmp_path / f"day{count}", search_requests=requests[:count], **files
        )
        receipts = serve_requests(spark, data_dir, output)
    statuses = rows(receipts, "request_id", "status")
    assert statuses == [(1, "answered"), (2, "empty"), (3, "answered")]
    answers = Table(spark, f"{output}/search_answers").read()
    assert rows(answers, "request_id", "movie_id") == [(1, "04"), (3, "05")]


def test_rerun_ingests_late_rows_within_processed_id_range(spark, tmp_path, output):
    votes = [(n, 1, "04", 10, START, START) for n in (1, 9, 5)]
    edits = [
        (1, START, "delete", "01"),
        (9, START, "?", "02"),
        (7, START, "delete", "03"),
    ]
    files = {"movie_lines": MOVIE_LINES, "rating_lines": RATING_LINES}
    versions = []
    for run, n in enumerate((2, 3, 3)):
        feeds = {"vote_feed": votes[:n], "movie_edits": edits[:n]}
        data_dir = write_inputs(tmp_path / str(run), **feeds, **files)
        queries.catalog_merge_votes(spark, data_dir, output, batches=1)
        queries.catalog_apply_edits(spark, data_dir, output, batches=1)
        assert_matches_definition(
            ingest.read_catalog(spark, output), "catalog_refresh", data_dir
        )
        versions.append(ingest.catalog_table(spark, output).version())
    assert versions[0] < versions[1] == versions[2]
    assert rows(LiveCatalog(spark, output).quarantine.read(), "edit_id") == [(9,)]


def test_serving_replaces_stale_answers_after_vote_merge(spark, tmp_path, output):
    requests = {"search_requests": [(1, START, "thing")]}
    files = {"movie_lines": MOVIE_LINES, "rating_lines": RATING_LINES}
    vote = (1, 1, "04", 10, START, START)
    data_dir = write_inputs(tmp_path / "all", vote_feed=[vote], **requests, **files)
    requests_only_dir = write_inputs(tmp_path / "requests", **requests)
    serve_requests(spark, data_dir, output)
    queries.catalog_merge_votes(spark, data_dir, output)
    serve_requests(spark, requests_only_dir, output)
    assert rows(Table(spark, f"{output}/search_answers").read(), "avg_rating") == [
        (7.0,)
    ]
    matches = search.search_title(spark, requests_only_dir, "thing", stored=output)
    assert rows(matches, "avg_rating") == [(7.0,)]

    queries.catalog_build(spark, data_dir, output)
    assert rows(
        search.search_title(spark, data_dir, "thing", output), "avg_rating"
    ) == [(4.0,)]
    merged = queries.catalog_merge_votes(spark, data_dir, output)
    assert_matches_definition(merged, "catalog_merge_votes", data_dir)


def test_serve_current_catalog_resumes_after_interruption(spark, awkward_dir, output):
    for write_number in (5, 7):
        with stop_at_write(write_number):
            serve_current_catalog(spark, awkward_dir, output)
    receipts = serve_current_catalog(spark, awkward_dir, output)
    assert_matches_definition(receipts, "serve_current_catalog", awkward_dir)


def test_result_table_overwrite_leaves_no_stale_rows(spark, awkward_dir, output):
    write_queries = (
        search.search_first_stored,
        recommend.recommend_best_stored,
        predict.predict_stored,
    )
    for query in write_queries:
        query(spark, awkward_dir, output)
        files = [str(file) for file in Path(output, "results").rglob("*.parquet")]
        assert_matches_definition(
            spark.read.parquet(*files), query.__name__, awkward_dir
        )


def test_late_edit_corrects_validity_intervals(spark, small_dir, output):
    first_day = START
    second_day = START + timedelta(days=1)
    history = ListingHistory(spark, output)
    history.load(inputs.movies(spark, small_dir).filter("movie_id = '04'"))
    edits = [
        (1, first_day, "upsert", "04::It (2005)::Sci-Fi"),
        (2, second_day, "delete", "04"),
    ]
    history.merge(frame(spark, edits, "movie_edits"), "renamed")
    columns = ("version", "title", "valid_from", "valid_to")
    assert rows(history.read(), *columns) == [
        (1, "thing", None, first_day),
        (2, "it", first_day, second_day),
    ]
    for _ in range(2):
        history.merge(
            frame(spark, [(3, first_day, "upsert", MOVIE_LINES[3])], "movie_edits"),
            "undone",
        )
    assert rows(history.read(), *columns) == [(1, "thing", None, second_day)]


def test_quarantine_and_report_tables_match_definitions(spark, awkward_dir, output):
    def read_table_rows(name, *columns):
        return rows(Table(spark, f"{output}/{name}").read(), *columns)

    queries.movies_ingest(spark, awkward_dir, output)
    queries.ratings_ingest(spark, awkward_dir, output)
    quarantined = read_table_rows("movies_quarantine") + read_table_rows(
        "ratings_quarantine"
    )
    assert quarantined == query_definition(awkward_dir, "malformed_lines")

    recommend.recommend_batch(spark, awkward_dir, output)
    select = "SELECT request_id, problem FROM result WHERE problem IS NOT NULL"
    problems = query_definition(awkward_dir, "recommend_request_check", select)
    assert read_table_rows("recommend_quarantine", "request_id", "problem") == problems

    predict.predict_backtest(spark, awkward_dir, output)
    select = "SELECT basis, count(*), avg(abs_error), avg(baseline_error) FROM result GROUP BY 1"
    expected = query_definition(awkward_dir, "predict_backtest", select)
    assert read_table_rows("backtest_report") == [
        pytest.approx(row) for row in expected
    ]
