"""Command-line interface. Each subcommand runs a job and exposes that job's parameters."""

import argparse
import importlib
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs import (
    descriptors,
    end_to_end,
    images,
    labels,
    reports,
    search,
    tagging,
    training,
    upkeep,
)
from pixlex.jobs.arguments import check_paths
from pixlex.session import build_session
from pixlex.sources.tables import write_table


def run_plan(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined analysis, such as search.search_similar_images, on a data directory and write the result."""
    module_name, _, function_name = name.rpartition(".")
    try:
        analysis = getattr(
            importlib.import_module(f"pixlex.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise ValueError(f"pixlex.plans has no analysis {name!r}") from None
    check_paths(spark, [data_dir], output)
    return write_table(analysis(spark, data_dir), output)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "pack": images.pack,
    "extract": images.extract,
    "extract-files": images.extract_files,
    "validate": descriptors.validate,
    "flatten": descriptors.flatten,
    "train": training.train,
    "fit-projection": training.fit_projection,
    "search": search.search_files,
    "search-queries": search.search_queries,
    "build-labels": labels.build_labels,
    "load-annotations": labels.load_annotations,
    "analyze": reports.analyze,
    "export-charts": reports.export_charts,
    "images-to-reports": end_to_end.images_to_reports,
    "train-tagger": tagging.train_tagger,
    "tag": tagging.tag_files,
    "upsert": upkeep.upsert,
    "update-index": upkeep.update_index,
    "refresh": upkeep.refresh,
    "merge-labels": upkeep.merge_labels,
    "watch-images": upkeep.watch_images,
    "watch-descriptors": upkeep.watch_descriptors,
    "plan": run_plan,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required job parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="pixlex", description="Bag-of-visual-words analytics on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    name = args.pop("command")
    show_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pixlex").setLevel(logging.INFO)
    try:
        result = COMMANDS[name](
            SparkSession.getActiveSession() or build_session(f"pixlex {name}"), **args
        )
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"pixlex {name}: {error}\n")
    if show_rows:
        result.show(show_rows)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )
