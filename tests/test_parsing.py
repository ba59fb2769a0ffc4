import pytest
from pyspark.sql import functions as F

from filmfold.functions import numbers, text
from filmfold.operators import parsing
from tests.support import frame, sort_rows, rows

# Synthetic input lines, many of them deliberately malformed.
MOVIES = {
    "007::Night Train (1999)::Action|Drama": (
        "007",
        "night train",
        "1999",
        1999,
        "action|drama",
    ),
    "10::Echo (Redux) (2003)::Drama": ("10", "echo", "Redux)", None, "drama"),
    "11::(9) Lives (2009)::Comedy": ("11", "(9) lives", "9) Lives", None, "comedy"),
    "12::Tight(2004)::Short": ("12", "tight(2004)", "2004", 2004, "short"),
    "13::Spare (2002)::Drama::extra": ("13", "spare", "2002", 2002, "drama"),
    "14:::Colon  ( 1999.9 ):::": ("14", ":colon ", " 1999.9 ", 1999, ":"),
    "15::ΟΔΟΣ İ (::": ("15", "ΟΔΟΣ İ".lower(), "", None, ""),
    "16::Open (2000::War": ("16", "open", "200", 200, "war"),
}
BAD_MOVIES = {
    "": "blank",
    "20::Cut (2002)": "too_few_fields",
    "21::No Year::War": "no_parenthesis",
}
RATINGS = {
    "1::007::42": ("1", "007", 42, None),
    "::::+07 ::0::extra": ("", "", 7, 0),
    "1:::2::-2147483648::1400000000000": ("1", ":2", -2147483648, None),
    "1::2::7:: 1400000000": ("1", "2", 7, None),
}
BAD_VOTES = [
    "",
    " ",
    "-",
    ".",
    "7.5",
    "7.",
    "7/10",
    "\t7",
    "7\x85",
    "٧",
    "1e1",
    "2147483648",
]


def evaluate(spark, function, values, data_type="STRING"):
    return dict(
        rows(
            frame(spark, values, f"given {data_type}").select(
                "*", function(F.col("given"))
            )
        )
    )


def test_movie_lines(spark):
    lines = frame(spark, [*MOVIES, *BAD_MOVIES, ""], "movie_lines")
    assert rows(parsing.parse_movies(lines)) == sort_rows(MOVIES.values())
    assert rows(
        parsing.malformed_movie_lines(lines), "raw_line", "reason", "n_lines"
    ) == sort_rows(
        (line, reason, 1 if line else 2) for line, reason in BAD_MOVIES.items()
    )


def test_rating_lines(spark):
    lines = frame(
        spark, [*RATINGS, *(f"1::2::{vote}::0" for vote in BAD_VOTES)], "rating_lines"
    )
    assert rows(parsing.parse_ratings(lines)) == sort_rows(RATINGS.values())
    assert rows(parsing.malformed_rating_lines(lines), "reason") == [
        ("bad_vote",)
    ] * len(BAD_VOTES)


@pytest.mark.parametrize("parse", [parsing.parse_movies, parsing.parse_ratings])
def test_strict_parsing_fails_even_if_no_column_is_read(spark, parse):
    assert parse(frame(spark, ["1::(2)::3"], "movie_lines"), strict=True).count() == 1
    with pytest.raises(Exception, match=r"Malformed line \(too_few_fields\): 1::2"):
        parse(frame(spark, ["1::(2)::3", "1::2"], "movie_lines"), strict=True).count()


def test_numbers_are_truncated_toward_zero(spark):
    expected = {
        "7.9": 7,
        "-0.5": 0,
        " 7. ": 7,
        ".9": 0,
        "+2e3": 2000,
        "999999999.5": 999999999,
    }
    expected |= dict.fromkeys(
        ["1e9", "1e999", "", ".", "7,5", "NaN", "inf", "7d", "0x7", None]
    )
    assert evaluate(spark, numbers.parse_truncated, expected) == expected


def test_rating_formatting_matches_python(spark):
    means = [
        total / count
        for count in range(1, 41)
        for total in range(-count, 10 * count + 1)
    ]
    means.append(2147483646.5)
    assert evaluate(spark, numbers.shortest_text, means, "DOUBLE") == {
        m: repr(m) for m in means
    }
    assert evaluate(spark, numbers.two_decimals, means, "DOUBLE") == {
        m: f"{m:.2f}" for m in means
    }


def test_words_split_on_any_whitespace_but_tokens_only_on_spaces(spark):
    raw_text = " red\tgear\xa0old  \x1fred\x1c"
    assert evaluate(spark, text.words, [raw_text]) == {
        raw_text: ["red", "gear", "old", "red"]
    }
    assert evaluate(spark, text.tokens, [raw_text, ""]) == {
        raw_text: raw_text.split(" "),
        "": [""],
    }
