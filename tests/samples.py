"""Synthetic input rows for the tests, including intentionally malformed records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

# Movie 7 is unrated, movies 1 and 8 are duplicates, and the last two votes match no movie.
MOVIE_LINES = [
    "01::Night Train (1999)::Action|Thriller",
    "02::The Last Night (2001)::Drama",
    "03::Last Train Home (2000)::Action|Drama",
    "04::Thing (2005)::Sci-Fi",
    "05::Summer Song (2000)::Musical",
    "06::Quiet Field (1990)::",
    "07::Unseen (2010)::Drama",
    "08::Night Train (1999)::Action|Thriller",
]
RATING_LINES = [
    "1::01::8::1400000001",
    "2::01::7::1400000002",
    "1::02::6::1400000003",
    "1::03::9::1400000004",
    "2::03::10::1400000005",
    "3::03::10::1400000006",
    "2::04::4::1400000007",
    "3::05::5::1400000008",
    "3::05::6::1400000009",
    "1::06::0::1400000010",
    "1::08::7::1400000011",
    "2::08::8::1400000012",
    "4::99::10::1400000013",
    "4::1::1::1400000014",
]

# One hour before daylight saving time starts in New York.
START = datetime(2024, 3, 10, 1, 0)
WORDS = [
    "night",
    "Train",
    "last",
    "old",
    "cold",
    "red",
    "gear",
    "the",
    "É",
    "ночь",
    "🎬",
    "2",
    "%",
]
GENRES = ["Drama", "Music", "Musical", "Action|Drama", " drama ||War|war", "", "|Short"]
YEARS = [
    1999,
    2000,
    2000,
    2000,
    2001,
    2004,
    1950,
    2020,
    2022,
    "2e3",
    " 1999.9 ",
    -15,
    "TV",
]
EDGE_CASE_MOVIE_LINES = [
    "\N{ZERO WIDTH NO-BREAK SPACE}1::Marked (2000)::Drama",
    "",
    "id::title::genres",
    "200::Cut Short (2002)",
    "201::Echo (Redux) (2003)::Drama::extra",
    "202::Tight(2004)::Short",
    "203:: (2000)::",
    "204:::Colon (999999999):::Drama",
    "205::" + "night red " * 40 + "(2022)::Drama",
    "::No Id (2000)::Drama",
    "206::a  b\tc (2000)::Drama",
]
EDGE_CASE_RATING_LINES = [
    "",
    "user::movie::rating::time",
    "1::3",
    "1::3::7.5::0",
    "1::3::\t7::0",
    "1::3::2147483648::0",
    "1::3:: +7 ",
    "::3::55::1400000000000",
    "1::::8::x",
    "2::201::-3::9999999999",
    "2::202::2147483647::0::extra",
    "2::202::2147483647::0::extra",
]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list]:
    """Generate all eight input tables from low-cardinality values to force ties and collisions."""
    rng = random.Random(seed)

    def random_phrase(max_words: int = 3) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(1, max_words)))

    def random_movie_line(movie_id: int) -> str:
        return (
            f"{movie_id}::{random_phrase()} ({rng.choice(YEARS)})::{rng.choice(GENRES)}"
        )

    def random_movie_id() -> str:
        return str(rng.choice([1, rng.randint(1, 12), rng.randint(1, 210)]))

    # A third of the listings are duplicates of one movie, either exact or one typo from another duplicate.
    spellings = ["Night Train"] * 6 + [
        "Night Trains",
        "Night Brains",
        "Nigh Train",
        "Night Train2",
    ]
    duplicates = [
        f"{n}::{rng.choice(spellings)} (2000)::Drama" for n in range(120, 180)
    ]
    movies = [random_movie_line(n) for n in [*range(1, 120), 20, 21]]
    ratings = [
        f"{rng.randint(1, 9)}::{random_movie_id()}::{rng.randint(4, 10)}::{rng.randint(0, 5) * 10**6}"
        for _ in range(1500)
    ]
    edits = [
        (
            edit_id,
            START + timedelta(days=rng.randint(0, 3)),
            rng.choice(["upsert", "upsert", "delete", "UPSERT", None]),
            rng.choice(
                [
                    random_movie_line(movie_id),
                    random_movie_line(movie_id),
                    str(movie_id),
                    "",
                    None,
                ]
            ),
        )
        for edit_id, movie_id in enumerate(
            rng.choices([*range(15, 30), 190, 191], k=80)
        )
    ]
    texts = [
        None,
        "",
        " ",
        "  ",
        "_",
        ".*",
        "NIGHT TRAIM",
        "nigt tran",
        "a  b",
        "night " * 50,
    ]
    texts += [random_phrase(2) for _ in range(25)]
    searches = [
        (
            search_id,
            _random_timestamp(rng),
            _random_user_id(rng),
            rng.choice(["night", rng.choice(texts)]),
        )
        for search_id in range(300)
    ]
    return {
        "movie_lines": EDGE_CASE_MOVIE_LINES + movies + duplicates + movies[30:32],
        "rating_lines": ratings + EDGE_CASE_RATING_LINES,
        "vote_feed": _simulate_redelivery(
            rng, _votes(rng, [random_movie_id() for _ in range(1500)])
        ),
        "movie_edits": _simulate_redelivery(rng, edits),
        "search_log": _simulate_redelivery(rng, searches),
        "search_requests": _add_ids_and_timestamps((text,) for text in texts),
        "recommend_requests": _add_ids_and_timestamps(
            (
                rng.choice(
                    ["2000", "2000", "1975.9", "2e3", "-999999999", "1e9", "NaN", None]
                ),
                rng.choice(["7", "7.9", " .9", "-0.5", "100", "7", "7,5"]),
                rng.choice(["DRAMA", "music", "action drama", "", None]),
                rng.choice(
                    [
                        random_phrase(),
                        random_phrase(),
                        "red\tred\xa0old",
                        "the " * 20,
                        "",
                        None,
                    ]
                ),
                rng.choice(
                    ["1", "3", " 7 ", "20", "1500", "2147483647", "0", "-3", "3.0"]
                ),
            )
            for _ in range(60)
        ),
        "predict_requests": _add_ids_and_timestamps(
            (title, rng.choice(["drama", "Music drama", "war ", "opera", "", None]))
            for title in [
                *texts,
                "thgin",
                "§ night",
                "night §",
                " night",
                "red " * 11,
                random_phrase(6),
            ]
        ),
    }


def _votes(rng: random.Random, movie_ids: list[str]) -> list[tuple]:
    max_lateness = timedelta(hours=48)
    delays = [timedelta(0)] * 6 + [
        -max_lateness,
        max_lateness,
        max_lateness + timedelta.resolution,
    ]
    votes = []
    for vote_id, movie_id in enumerate(movie_ids):
        event_time = _random_timestamp(rng)
        user_id = _random_user_id(rng)
        rating = rng.randint(5, 11)
        vote = [
            vote_id,
            user_id,
            movie_id,
            rating,
            event_time,
            event_time + rng.choice(delays),
        ]
        if rng.random() < 0.04:
            vote[rng.randint(2, 4)] = None
        votes.append(tuple(vote))
    # Add a chain of users that forms a separate connected component, with pre-epoch timestamps.
    pre_epoch = datetime(1969, 12, 31, 23, 50)
    return votes + [
        (-n, 100 + n // 2, f"x{(n + 1) // 2}", 9, pre_epoch, pre_epoch)
        for n in range(1, 12)
    ]


def _random_user_id(rng: random.Random) -> int | None:
    return rng.choice([1, rng.randint(2, 40), rng.randint(0, 40) or None])


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        minutes=15 * rng.randint(-20, 120), microseconds=rng.randint(0, 1)
    )


def _simulate_redelivery(rng: random.Random, records: list[tuple]) -> list[tuple]:
    delivered = records + rng.choices(records, k=len(records) // 4)
    rng.shuffle(delivered)
    return delivered


def _add_ids_and_timestamps(requests) -> list[tuple]:
    return [(2 * index, START, *request) for index, request in enumerate(requests)]
