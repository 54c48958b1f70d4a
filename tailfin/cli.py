"""Command-line interface. Each job is a subcommand whose arguments are derived from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import SparkSession

from tailfin.analytics.views import query_views
from tailfin.catalogue.crawl import metadata_live_fetch
from tailfin.errors import (
    ChangedInputError,
    MissingColumnsError,
    MissingInputError,
    StageError,
)
from tailfin.jobs import JOBS
from tailfin.ml.classifier import CLUSTER_MODEL, LABEL_MODEL
from tailfin.ml.profiles import predict_segment
from tailfin.plans.runs import RUN_STAGES, report_run, run_stage
from tailfin.plans.stages import SOURCE_TABLES
from tailfin.session import build_session
from tailfin.sources.web import HttpFetcher

log = logging.getLogger(__name__)

COMMANDS = (
    report_run,
    *chain(*JOBS.values()),
    metadata_live_fetch,
    run_stage,
    query_views,
    predict_segment,
)

_BOOLEAN_FLAG = argparse.BooleanOptionalAction

# Command parameter name -> keyword arguments for argparse's add_argument().
ARGUMENTS = {
    "data_dir": {
        "help": "the folder of input tables or the output of a run; several with commas between"
    },
    "out_dir": {"help": "the folder of stored tables, exports, reports and models"},
    "forced": {
        "type": json.loads,
        "help": 'headings to force to columns, like {"Owner": "airline_name"}',
    },
    "fetch": {
        "type": HttpFetcher,
        "metavar": "USER_AGENT",
        "help": "ask the public services, giving them this text on how to reach you",
    },
    "tokenizer_dir": {"help": "the folder of vocabulary files"},
    "table": {"help": "the name of the catalog table"},
    "current_year": {"type": int, "help": "the last valid entry year"},
    "regions": {"nargs": "+", "help": "show only these regions"},
    "min_fleet": {"type": int, "help": "the least number of aircraft of an airline"},
    "min_rows": {"type": int, "help": "the least number of rows of an airline"},
    "n": {"type": int, "help": "the length of the ranking"},
    "k": {"type": int, "help": "the number of neighbours"},
    "segments": {"type": int, "help": "the number of segments"},
    "seed": {"type": int, "help": "seeds the k-means starts and the train/test split"},
    "resume": {"action": _BOOLEAN_FLAG, "help": "go on with an unfinished run"},
    "train": {"action": _BOOLEAN_FLAG, "help": "fit and save the classifier first"},
    "run": {"choices": RUN_STAGES, "help": "the run that the stage belongs to"},
    "source": {
        "choices": SOURCE_TABLES,
        "help": "the form in which the aircraft lists were delivered",
    },
    "model": {
        "choices": (CLUSTER_MODEL, LABEL_MODEL),
        "help": "the saved classifier to ask",
    },
    "stage": {"help": "the stage to run"},
    "sql": {"help": "a query over the analysis views"},
    "fleet_size": {"type": float, "help": "the number of aircraft"},
    "diversity_score": {"type": float, "help": "the number of distinct types"},
    "modernity_index": {"type": float, "help": "the share of modern aircraft"},
    "new_gen_share": {"type": float, "help": "the share of the newest designs"},
}


def build_parser(commands: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(
        prog="tailfin", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in commands:
        description = inspect.getdoc(command)
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(
                command.__name__, help=summary, description=description
            ),
            command,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser(commands).parse_args(argv))
    command, show_limit, save_path = (
        arguments.pop(name) for name in ("command", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tailfin").setLevel(logging.INFO)
    try:
        result = command(
            SparkSession.getActiveSession() or build_session(), **arguments
        )
    except (
        ChangedInputError,
        MissingInputError,
        MissingColumnsError,
        StageError,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None and save_path:
        result.write.parquet(save_path)
    elif result is not None:
        result.show(show_limit, truncate=False)
    return 0


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option, default=parameter.default, **ARGUMENTS[parameter.name]
            )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder instead",
    )
    parser.set_defaults(command=command)
