import pytest

from filmfold.jobs.answers import write_search_report
from filmfold.operators import records, search
from filmfold.sources.tables import Table
from tests.samples import START
from tests.support import frame, rows

EXPECTED_MATCHES = {
    "NIGHT": ["01", "02", "08"],
    "hin": ["04"],
    "unseen": [],
    "%": [],
    "": ["01", "02", "03", "04", "05", "06", "08"],
}


@pytest.mark.parametrize(("text", "ids"), EXPECTED_MATCHES.items())
def test_single_search(catalog, text, ids):
    expected = [(movie_id,) for movie_id in ids]
    assert rows(search.search(catalog, text), "movie_id") == expected
    assert rows(search.search_first(catalog, text), "movie_id") == expected[:1]


def test_batch_search_matches_single_searches(spark, catalog):
    requests = frame(
        spark,
        [(n, START, text) for n, text in enumerate(EXPECTED_MATCHES)],
        "search_requests",
    )
    assert rows(search.search_batch(catalog, requests), "request_id", "movie_id") == [
        (request_id, movie_id)
        for request_id, ids in enumerate(EXPECTED_MATCHES.values())
        for movie_id in ids
    ]


def test_search_report_overwrites_previous_report(spark, catalog, output):
    def read_report_lines():
        return [
            line
            for (line,) in rows(Table(spark, f"{output}/search_report", "text").read())
        ]

    lines = ["Title: thing", "Year: 2005", "Genre(s): sci-fi", "Rating (1-10): 4.0"]
    report = write_search_report(catalog, "HIN", output)
    assert rows(report) == [("04", "Movie Found!", "\n".join(lines))]
    assert sorted(read_report_lines()) == sorted(["Movie Found!", *lines, ""])

    assert write_search_report(catalog, "unseen", output).isEmpty()
    assert read_report_lines() == ["No Movies Found with That Name!"]


def test_intersect_with_fallback_skips_disjoint_sets(catalog):
    night, train, song = (
        search.search(catalog, text) for text in ("night", "train", "song")
    )
    assert rows(records.common_records(night, train), "title") == [("night train",)]
    assert rows(records.intersect_with_fallback(night, song, train), "title") == [
        ("night train",)
    ]
    assert rows(
        records.mean_whole_rating(records.intersect_with_fallback(night, song))
    ) == [(2, 6.5)]
    assert rows(records.mean_whole_rating(records.common_records(night, song))) == [
        (0, 0.0)
    ]
