"""Run a job from the command line: ``python -m swipewatch JOB DATA_DIR [options]``.

CLI options are generated from each job's parameters, and help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from swipewatch.models.candidates import candidate_named
from swipewatch.plans import (
    drift,
    evaluation,
    features,
    governance,
    ingestion,
    maintenance,
    monitoring,
    scoring,
    training,
)
from swipewatch.session import build_session
from swipewatch.sources.stores import Table
from swipewatch.streaming import messages, monitor, views, windows
from swipewatch.streaming import scoring as stream_scoring
from swipewatch.streaming.feeds import Feed
from swipewatch.workspace import Workspace

_BATCH_MODULES = (
    ingestion,
    features,
    maintenance,
    training,
    evaluation,
    governance,
    scoring,
    drift,
    monitoring,
)
_STREAM_MODULES = (windows, messages, stream_scoring, monitor, views)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Maps a parameter's type annotation to its argparse settings.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": _instant},
    "Sequence[float]": {"type": float, "nargs": "+"},
    "Sequence[Candidate]": {"type": candidate_named, "nargs": "+"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _BATCH_MODULES + _STREAM_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def show_metrics(spark: SparkSession, output_dir: str) -> None:
    """Print the current metrics for an output directory."""
    print(json.dumps(Workspace(spark, output_dir, output_dir).metrics.read(), indent=2))


def show_folders(spark: SparkSession, table: str) -> None:
    """Print the directories containing a table's current data files, so other tools can read them directly."""
    print(*Table(spark, table).folders(), sep="\n")


def reset_state(spark: SparkSession, output_dir: str) -> None:
    """Reset an output directory's events, alerts, counters and streams. Models are kept and no files are deleted."""
    Workspace(spark, output_dir, output_dir).clear_live_state()


def build_parser(functions: Collection[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to the transaction jobs and output utilities."""
    parser = argparse.ArgumentParser(
        prog="swipewatch", description="Card-transaction risk analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for function in functions or (
        *discover_jobs().values(),
        show_metrics,
        show_folders,
        reset_state,
    ):
        help_text = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__, help=help_text.splitlines()[0], description=help_text
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Collection[Callable] = ()
) -> None:
    options = vars(build_parser(functions).parse_args(argv))
    function, master, num_rows, save_path = (
        options.pop(key) for key in ("function", "master", "show", "save")
    )
    if "feed" in options:
        options["feed"] = _resolve_feed(
            options["feed"],
            **{name: options.pop(name) for name in vars(options["feed"])},
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = function(build_session(master), **options)
    if result is not None and save_path:
        result.write.parquet(save_path)
    elif result is not None:
        result.show(num_rows, truncate=60)


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif parameter.name == "feed":
        subparser.set_defaults(feed=parameter.default)
        subparser.add_argument(
            "--source",
            help="read JSON messages from kafka://host:port/topic or a folder",
        )
        subparser.add_argument(
            "--interval",
            help="keep running, and look for input this often, such as '10 seconds'",
        )
        subparser.add_argument(
            "--batches",
            type=int,
            help="replay the table in arrival order in this many batches",
        )
        subparser.add_argument(
            "--checkpoint",
            help="note the stream's progress here instead of in the output folder",
        )
        subparser.add_argument(
            "--batch-limit",
            type=int,
            help="the most files, or messages of a topic, in one batch",
        )
    else:
        settings = _OPTION_TYPES[parameter.annotation.removesuffix(" | None")]
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            **settings,
        )


def _resolve_feed(
    default_feed: Feed,
    batches: int | None,
    checkpoint: str | None,
    **stream_options: str | int | None,
) -> Feed:
    return Feed(
        batches=batches
        or (None if any(stream_options.values()) else default_feed.batches),
        checkpoint=checkpoint,
        **stream_options,
    )
