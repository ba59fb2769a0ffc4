import pytest

from filmfold.cli import main
from filmfold.sources.tables import Table
from tests.samples import MOVIE_LINES, RATING_LINES
from tests.support import assert_matches_definition


def test_build_search_recommend_and_predict_commands(spark, tmp_path, output, capsys):
    def run_cli(*args):
        main([*args, "--output", output])
        return capsys.readouterr().out

    (tmp_path / "movies.dat").write_text("\n".join(MOVIE_LINES))
    (tmp_path / "ratings.dat").write_text("\r\n".join(RATING_LINES))
    with pytest.raises(SystemExit):
        run_cli("search", "night")
    input_args = (
        "--movies",
        f"{tmp_path}/movies.dat",
        "--ratings",
        f"{tmp_path}/ratings.dat",
    )
    assert (
        run_cli("build", *input_args, "--strict") == "Stored a catalog of 7 movies.\n"
    )

    expected_report = (
        "\nTitle: thing\nYear: 2005\nGenre(s): sci-fi\nRating (1-10): 4.0\n"
    )
    assert run_cli("search", "hin") == "Movie Found!\n" + expected_report
    assert run_cli("search", "unseen") == "No Movies Found with That Name!\n"
    assert (
        run_cli("recommend", "--year", "2004", "--rating", "4", "-k", "1")
        == expected_report
    )
    assert (
        run_cli("predict", "ginth", "--genres", "western")
        == "The Predicted Rating Is: 5.67\n"
    )


@pytest.mark.parametrize("query", ["rating_stats", "rating_history"])
def test_run_command_writes_query_result(spark, data_root, output, query):
    data_dir = str(data_root / "sf0.001")
    main(["run", query, "--data", data_dir, "--output", output])
    assert_matches_definition(
        Table(spark, f"{output}/{query}_result").read(), query, data_dir
    )
