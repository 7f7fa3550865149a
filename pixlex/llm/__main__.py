"""Run a text analysis on a data directory and write the result: ``python -m pixlex.llm ANALYSIS DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.arguments import check_paths
from pixlex.llm import queries
from pixlex.session import build_session
from pixlex.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    analyses = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__annotations__
        == {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    }
    parser = argparse.ArgumentParser(
        prog="pixlex.llm", description="Prepare text for training language models."
    )
    parser.add_argument("analysis", choices=analyses)
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    name, data_dir, output = vars(parser.parse_args(argv)).values()
    spark = SparkSession.getActiveSession() or build_session(f"pixlex {name}")
    check_paths(spark, [data_dir], output)
    write_table(analyses[name](spark, data_dir), output, mode="error")


if __name__ == "__main__":
    main()
