"""Command-line interface: build a catalog from raw files, query it, or run a predefined query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.functions.scoring import KeywordRule
from filmfold.jobs.ingest import MalformedLinesError, read_catalog, store_catalog
from filmfold.jobs.serve import ServingRules, serve
from filmfold.operators import results
from filmfold.operators.predict import SubsetRule, predict_rating
from filmfold.operators.recommend import Preference, recommend
from filmfold.operators.search import search
from filmfold.operators.subsets import MAX_TOKENS
from filmfold.plans.registry import all_queries
from filmfold.session import build_session
from filmfold.sources.tables import overwrite_table

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("filmfold").setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (FileNotFoundError, MalformedLinesError) as error:
        parser.exit(1, f"{error}\n")


def _build_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and store the catalog from raw movie and rating files."""
    catalog = store_catalog(spark, args.movies, args.ratings, args.output, args.strict)
    print(f"Stored a catalog of {catalog.count()} movies.")


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search a stored catalog for movies whose title contains the given text."""
    matches = search(read_catalog(spark, args.output), args.text)
    print(matches.agg(results.search_message(F.count("*"))).first()[0])
    _print_reports(matches, order="movie_id")


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recommend the movies in a stored catalog that best match the given preferences."""
    preference = Preference(
        args.year, args.rating, args.genre, args.words, KeywordRule(args.rule)
    )
    _print_reports(
        recommend(read_catalog(spark, args.output), preference, args.k), order="rank"
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict the rating of a proposed movie from a stored catalog."""
    catalog = read_catalog(spark, args.output)
    prediction = predict_rating(catalog, args.title, args.genres, SubsetRule(args.rule))
    message = prediction.select(results.prediction_message()).first()[0]
    print(message or f"A title may have at most {MAX_TOKENS} words.")


def _serve_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process all pending requests, building the catalog first if it does not exist."""
    rules = ServingRules(KeywordRule(args.word_rule), SubsetRule(args.subset_rule))
    receipts = serve(
        spark, args.movies, args.ratings, args.requests, args.output, rules
    )
    receipts.groupBy("kind", "status").count().orderBy("kind", "status").show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables and store its result."""
    query = all_queries()[args.query]
    params = inspect.signature(query).parameters
    if args.stored and "stored" not in params:
        raise SystemExit(f"{args.query} does not read a stored catalog.")
    path_kwargs = {
        name: getattr(args, name) for name in ("output", "stored") if name in params
    }
    result = query(spark, args.data, **path_kwargs)
    overwrite_table(result, args.output, f"{args.query}_result").show(truncate=40)


def _print_reports(movies: DataFrame, order: str) -> None:
    """Print the movie reports, fetching one partition at a time."""
    for row in results.movie_reports(movies, order).orderBy(order).toLocalIterator():
        print(f"\n{row.report}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmfold", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, raw_files: bool = False
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", required=True, help="folder of the stored tables"
        )
        if raw_files:
            subparser.add_argument(
                "--movies", required=True, help="movie file, folder or pattern"
            )
            subparser.add_argument(
                "--ratings", required=True, help="rating file, folder or pattern"
            )
        return subparser

    build_parser = add_command("build", _build_catalog, raw_files=True)
    build_parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )

    add_command("search", _search).add_argument("text")

    recommend_parser = add_command("recommend", _recommend)
    recommend_parser.add_argument("--year", type=float, required=True)
    recommend_parser.add_argument("--rating", type=float, required=True)
    recommend_parser.add_argument("--genre", default="")
    recommend_parser.add_argument("--words", default="")
    recommend_parser.add_argument(
        "-k", type=int, default=10, help="number of movies to show"
    )
    keyword_rules = [rule.value for rule in KeywordRule]
    recommend_parser.add_argument("--rule", choices=keyword_rules, default="every-word")

    predict_parser = add_command("predict", _predict)
    predict_parser.add_argument("title")
    predict_parser.add_argument("--genres", default="", help="separated by spaces")
    subset_rules = [rule.value for rule in SubsetRule]
    predict_parser.add_argument("--rule", choices=subset_rules, default="best-subset")

    serve_parser = add_command("serve", _serve_requests, raw_files=True)
    serve_parser.add_argument(
        "--requests", required=True, help="folder of the three request tables"
    )
    serve_parser.add_argument(
        "--word-rule", choices=keyword_rules, default="every-word"
    )
    serve_parser.add_argument(
        "--subset-rule", choices=subset_rules, default="best-subset"
    )

    list_parser = commands.add_parser(
        "list", help="Say what each ready-made query is for."
    )
    list_parser.set_defaults(command=None)

    run_parser = add_command("run", _run_query)
    run_parser.add_argument(
        "query", choices=all_queries(), metavar="query", help="a name from list"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--stored", help="folder of a stored catalog to use in place of the lines"
    )
    return parser
