"""Small inputs for the text tests. All words, names and numbers in them are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pixlex.sources.tables import table_path
from tests.samples import make_df

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = "row key score spans identifiers place digest signature kept rows leaked findings event part".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random nonsense words. Texts with different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "nu", "pé", "ra", "so", "tu"], k=3))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame with extra columns whose names collide with the operators' own."""
    return add_conflicting_columns(
        make_df(spark, list(rows), "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
