"""Command-line interface: ``python -m cointide --help``."""

import argparse
import inspect
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from cointide.operators.prices import MONTHLY_PRICING_METHODS
from cointide.plans import (
    files,
    interest,
    markets,
    prices,
    quality,
    regimes,
    shares,
    steps,
    studies,
    upkeep,
)
from cointide.plans.inputs import Inputs
from cointide.session import build_session
from cointide.settings import FILE_STUDY
from cointide.sources.interest_files import INTEREST_FILE_GLOB
from cointide.sources.price_files import PRICE_FILE_GLOB
from cointide.sources.sinks import read_csv, save_table
from cointide.sources.tables import SCHEMAS, literal_table
from cointide.streaming import feed, scoring
from cointide.streaming.files import build_price_files_job
from cointide.streaming.job import StreamJob, read_landing_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        prices,
        interest,
        quality,
        shares,
        studies,
        markets,
        regimes,
        upkeep,
        files,
        steps,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and "data_dir" in inspect.signature(job).parameters
}

FEED_JOBS = {
    "quotes": feed.quote_log_job,
    "monthly": feed.monthly_prices_job,
    "board": feed.price_board_job,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:<27}{inspect.getdoc(job).splitlines()[0]}")
    else:
        args.action(build_session(args.master, dict(args.conf)), args).show(
            truncate=False
        )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_defaults = {
        name: p.default
        for name, p in parameters.items()
        if isinstance(p.default, str | int | float | tuple)
    }
    study_defaults = (
        asdict(parameters["settings"].default) if "settings" in parameters else {}
    )
    overrides = _cast_options(args.job, args.set, job_defaults | study_defaults)
    options = {name: overrides.pop(name) for name in job_defaults if name in overrides}
    if study_defaults:
        options["settings"] = replace(parameters["settings"].default, **overrides)
    if "out_dir" in parameters:
        options["out_dir"] = args.out
    return save_table(job(spark, args.data, **options), f"{args.out}/results", args.job)


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.runs:
        runs = _read_config_table(spark, args.runs, "file_runs")
    else:
        symbol, price_path, interest_path = args.run
        if "/" not in price_path or "/" not in interest_path:
            raise SystemExit(
                "give each file as FOLDER/NAME, with FOLDER below the root of the tree"
            )
        run = (1, symbol, *posixpath.split(price_path), *posixpath.split(interest_path))
        runs = literal_table(spark, [run], SCHEMAS["file_runs"])
    investor_shares = (
        _read_config_table(spark, args.shares, "investor_shares") if args.shares else ()
    )
    overrides = {
        "k": args.k,
        "seed": args.seed,
        "pricing": args.pricing,
    } | _cast_options("study", args.set, asdict(FILE_STUDY))
    files.run_market_study(
        spark,
        args.files,
        runs,
        investor_shares,
        args.out,
        replace(FILE_STUDY, **overrides),
    )
    spark.read.parquet(f"{args.out}/run_status").orderBy("run_id").show(truncate=False)
    return spark.read.parquet(f"{args.out}/regime_summary").orderBy("run_id", "cluster")


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files.import_price_files(
        spark, args.files, args.out, args.price_glob, args.time_format
    )
    if args.recover_dates:
        save_table(
            files.recover_dates(spark, args.files, args.out, args.price_glob),
            args.out,
            "date_forms",
        )
    files.import_interest_files(spark, args.files, args.out, args.interest_glob)
    return (
        files.catalog_folder(spark, args.files, args.out)
        .groupBy("layout")
        .count()
        .orderBy("layout")
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = _stream_job(spark, args)
    job.start(args.every).awaitTermination()
    return job.result()


def _stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.job == "files":
        return build_price_files_job(spark, args.landing, args.out, args.time_format)
    price_stream = read_landing_stream(spark, args.landing, "price_rows")
    if args.job in FEED_JOBS:
        return FEED_JOBS[args.job](price_stream, args.out)
    if not args.data or (args.job == "aligned" and not args.exports):
        raise SystemExit("scores needs --data, and aligned needs --data and --exports")
    inputs = Inputs(spark, args.data)
    if args.job == "aligned":
        interest_stream = read_landing_stream(spark, args.exports, "search_interest")
        return feed.build_aligned_studies_job(
            price_stream, interest_stream, inputs.table("studies"), args.out
        )
    scoring.ensure_model(inputs.target_points(), args.out)
    return scoring.build_regime_scoring_job(price_stream, inputs.interest(), args.out)


def _read_config_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = SCHEMAS[table]
    return (
        read_csv(spark, path, schema)
        if path.endswith(".csv")
        else spark.read.schema(schema).parquet(path)
    )


def _cast_options(
    job_name: str, overrides: Sequence[tuple[str, str]], defaults: Mapping[str, object]
) -> dict[str, object]:
    """Cast each override to the type of its default. List values are comma-separated."""

    def cast_value(default: object, text: str) -> object:
        if isinstance(default, tuple):
            return tuple(cast_value(default[0], part) for part in text.split(","))
        return (
            bool(["false", "true"].index(text.lower()))
            if isinstance(default, bool)
            else type(default)(text)
        )

    if unknown := sorted(dict(overrides).keys() - defaults.keys()):
        raise SystemExit(
            f"{job_name} has no setting {unknown[0]}; it has: {', '.join(defaults) or 'none'}"
        )
    return {name: cast_value(defaults[name], text) for name, text in overrides}


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cointide", description="Coin prices, search interest and market regimes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")
    key_value_kwargs = {
        "type": _name_and_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, action: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("--out", required=True, help="output folder")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command(
        "run",
        _run_job,
        "run one job on a folder of tables and store its result in OUT/results/JOB",
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--set", help="a setting of the job, such as k=5", **key_value_kwargs
    )

    study_parser = add_command(
        "study", _run_study, "run the whole study on raw CSV files"
    )
    study_parser.add_argument("--files", required=True, help="root of the folder tree")
    runs_group = study_parser.add_mutually_exclusive_group(required=True)
    runs_group.add_argument("--runs", help="CSV or Parquet table of runs")
    runs_group.add_argument(
        "--run",
        nargs=3,
        metavar=("SYMBOL", "PRICES", "INTEREST"),
        help="one run; files as FOLDER/NAME",
    )
    study_parser.add_argument(
        "--shares", help="CSV or Parquet table of investor shares"
    )
    study_parser.add_argument(
        "-k", type=int, default=FILE_STUDY.k, help="number of regimes"
    )
    study_parser.add_argument("--seed", type=int, default=FILE_STUDY.seed)
    study_parser.add_argument(
        "--pricing",
        choices=MONTHLY_PRICING_METHODS,
        default=FILE_STUDY.pricing,
        help="how a month is priced",
    )
    study_parser.add_argument(
        "--set",
        help=f"one of {', '.join(asdict(FILE_STUDY))}; lists with commas",
        **key_value_kwargs,
    )

    import_parser = add_command(
        "import",
        _run_import,
        "catalogue a folder tree and load its price and interest files",
    )
    import_parser.add_argument("--files", required=True, help="root of the folder tree")
    import_parser.add_argument("--price-glob", default=PRICE_FILE_GLOB)
    import_parser.add_argument("--interest-glob", default=INTEREST_FILE_GLOB)
    import_parser.add_argument(
        "--time-format", help="a further form of times to read, such as MM/dd/yyyy"
    )
    import_parser.add_argument(
        "--recover-dates",
        action="store_true",
        help="work out other date forms and store their quotes",
    )

    stream_parser = add_command(
        "stream", _run_stream, "keep tables current from a landing folder"
    )
    stream_parser.add_argument(
        "job", choices=[*FEED_JOBS, "aligned", "scores", "files"]
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which price rows or price files arrive",
    )
    stream_parser.add_argument(
        "--exports", help="folder in which search-interest rows arrive"
    )
    stream_parser.add_argument(
        "--data", help="folder of input tables, for the studies or the model"
    )
    stream_parser.add_argument(
        "--time-format", help="a further form of times to read in price files"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    return parser
