"""Caller-supplied Python functions applied in Arrow batches (the only Python on the hot path)."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.session import ship_package


def map_column(df: DataFrame, col: str, make_fn: Callable[[], Callable[[str], str]], out_col: str) -> DataFrame:
    """Apply a caller's string function to one column in Arrow batches.

    ``make_fn`` runs once per task (not per row) to build the function, so any setup is paid once;
    null values give null without calling it. Results stay on their own rows.
    """
    ship_package(df.sparkSession)

    @pandas_udf("string")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = make_fn()
        for s in batches:
            yield s.map(lambda v: None if v is None else fn(v))

    return df.withColumn(out_col, apply(F.col(col)))


def count_terms(df: DataFrame, col: str, tokenize: Callable[[str], Iterable[str]], out_col: str) -> DataFrame:
    """Apply a caller's tokenizer to one column in Arrow batches and add ``out_col``: a map from each
    term of the text to its occurrences there. Null texts give an empty map without calling it."""
    ship_package(df.sparkSession)

    @pandas_udf("map<string,bigint>")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: {} if text is None else dict(Counter(tokenize(text))))

    return df.withColumn(out_col, apply(F.col(col)))


def map_chunks(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a caller's function to chunks of rows in parallel and concatenate the results, any number
    of rows per chunk with the columns of ``schema``.

    Spark decides where chunks begin and end (at most spark.sql.execution.arrow.maxRecordsPerBatch
    rows each), so the function should treat every row by itself. Order is not kept.
    """
    ship_package(df.sparkSession)

    def apply(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            yield fn(chunk)

    return df.mapInPandas(apply, schema)
