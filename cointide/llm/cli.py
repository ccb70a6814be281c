"""Apply one corpus job to a data folder and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from cointide.llm import jobs
from cointide.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``. Fail rather than overwrite if the output directory already exists."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    out_dir = options.pop("out_dir")
    job(build_session(), **options).write.parquet(out_dir)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each optional job parameter."""
    parser = argparse.ArgumentParser(prog="python -m cointide.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder that holds the tables",
        )
        subparser.add_argument(
            "--out",
            dest="out_dir",
            required=True,
            help="folder for the result; it must not exist",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    nargs="+" if isinstance(parameter.default, tuple) else None,
                    help="default: %(default)s",
                )
    return parser
