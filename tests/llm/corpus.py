"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlemill.session import create_local_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "ÉTÉ été 😀 naïve\u00a0word",
    "a\x00b\x1fc\u2028d",
    "\n\nx\r\n\n",
)


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("abdegiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_lines: int, words_per_line: int = 12) -> str:
    return "\n".join(
        " ".join(generate_words(rng, words_per_line)).capitalize() + "."
        for _ in range(num_lines)
    )


def make_text_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names might collide with an operator's internal columns."""
    return df.withColumns({name: lit(f"own {name}") for name in names})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_operator(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
