"""CLI: ``python -m inkmill JOB --data-dir FOLDER [--output-dir FOLDER] [options]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from inkmill.catalog import JOB_MODULES, discover_jobs
from inkmill.models import Learner, LinearSvm, NearestClassMean, RandomForest
from inkmill.session import get_session
from inkmill.streaming.clustering import IncrementalKMeans

LEARNERS = {
    "svm": LinearSvm(),
    "hinge-svm": LinearSvm(loss="hinge"),
    "forest": RandomForest(),
    "kmeans": IncrementalKMeans(),
    "nearest-mean": NearestClassMean(),
}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing supported parameters as options."""
    parser = argparse.ArgumentParser(
        "inkmill", description="Run a job and show its result."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has chosen one"
    )
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        summary = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        subparser.add_argument(
            "--result-dir", help="a new folder for the result, as Parquet"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    options = vars(build_parser(modules).parse_args(argv))
    job, master, show, result_dir = map(
        options.pop, ("job", "master", "show", "result_dir")
    )
    spark = get_session(master)
    result_df = discover_jobs(modules)[job](spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(show, truncate=32)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, param in list(inspect.signature(job).parameters.items())[1:]:
        arg_type = param.annotation
        origin = typing.get_origin(param.annotation)
        flag = f"--{name.replace('_', '-')}"
        required = param.default is param.empty
        kwargs = {"required": True} if required else {"default": param.default}
        if param.default not in (None, param.empty):
            kwargs["help"] = "default: %(default)s"
        if origin:
            arg_type = typing.get_args(arg_type)[0]
        if arg_type is Learner:
            parser.add_argument(
                flag, type=_get_learner, metavar="|".join(LEARNERS), **kwargs
            )
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif origin is tuple:
            parser.add_argument(flag, type=arg_type, nargs="+", **kwargs)
        elif arg_type in (int, float, str) and param.annotation in (
            arg_type,
            arg_type | None,
        ):
            parser.add_argument(flag, type=arg_type, **kwargs)


def _get_learner(name: str) -> Learner:
    if name not in LEARNERS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(LEARNERS)}")
    return LEARNERS[name]
