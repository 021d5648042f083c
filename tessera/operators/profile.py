"""Table profiling: column profile, summary statistics, histograms, correlations, value counts,
contingency tables, distinct values and the two ends of a sorted table.

Every statistic over many columns comes from scans of the whole table that treat all columns at once,
with partial results merged across tasks; no column has a job of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from tessera.operators.ranking import ranked_small
from tessera.session import ship_package


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer or floating type, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (IntegralType, FractionalType))]


def profile(df: DataFrame) -> DataFrame:
    """Ordinal, name, short SQL type, row count and non-null count of every column."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"non_null__{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows"),
                        F.col(f"non_null__{i}").alias("non_null")) for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*structs)))


def describe(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Quartiles interpolate linearly between order statistics. One scan gives the moments and mergeable
    sketches of rank error 1 / ``accuracy``; ``exact`` adds the scan of ``exact_quantiles``, without it
    the sketches' quartiles are returned.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    qs = [0.25, 0.5, 0.75]
    x = [F.col(f"`{c}`").cast("double") for c in cols]
    wanted = _bracket_ranks(qs, accuracy) if exact else qs
    stats = df.agg(*[F.struct(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                              F.max(v).alias("max"), F.percentile_approx(v, wanted, accuracy).alias("near")) for v in x]).first()
    if exact:
        quartiles = _quantiles_between(df, cols, qs, [s["near"] for s in stats], [s["count"] for s in stats])
    else:
        quartiles = {(i, q): s["near"][k] for i, s in enumerate(stats) if s["near"] for k, q in enumerate(qs)}
    rows = [(c, s["count"], s["mean"], s["std"], s["min"], *[quartiles.get((i, q)) for q in qs], s["max"]) for i, (c, s) in enumerate(zip(cols, stats))]
    return df.sparkSession.createDataFrame(rows, "column_name string, count long, mean double, std double, min double, "
                                                 "p25 double, p50 double, p75 double, max double")


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """(column_name, q, value): the q-quantile of each column's non-null values, interpolated
    linearly between the order statistics around h = q * (n - 1). Columns without values have no
    rows.

    Mergeable sketches bracket every quantile between two values of nearby rank. One further scan
    counts what lies below each bracket and, value by value, what lies inside: about 4 / ``accuracy``
    of all values, so no column is sorted or gathered.
    """
    x = [F.col(f"`{c}`").cast("double") for c in cols]
    stats = df.agg(*[F.struct(F.count(v).alias("count"), F.percentile_approx(v, _bracket_ranks(qs, accuracy), accuracy).alias("near")) for v in x]).first()
    found = _quantiles_between(df, cols, qs, [s["near"] for s in stats], [s["count"] for s in stats])
    return df.sparkSession.createDataFrame([(cols[i], float(q), value) for (i, q), value in found.items()], "column_name string, q double, value double")


def _bracket_ranks(qs: Sequence[float], accuracy: int) -> list[float]:
    """Two ranks around each quantile, twice the sketches' error away."""
    return [min(max(q + side * 2 / accuracy, 0.0), 1.0) for q in qs for side in (-1, 1)]


def _quantiles_between(df: DataFrame, cols: Sequence[str], qs: Sequence[float], near: Sequence[Sequence[float] | None],
                       sizes: Sequence[int]) -> dict[tuple[int, float], float]:
    """The quantiles of each column (by position), found between the values ``near`` of ``_bracket_ranks``."""
    brackets = {(i, q): (near[i][2 * k], near[i][2 * k + 1]) for i in range(len(cols)) if sizes[i] for k, q in enumerate(qs)}
    result: dict[tuple[int, float], float] = {}
    while brackets:
        places = list(brackets)
        counts = _count_between(df, [(cols[i], *brackets[i, q]) for i, q in places])
        upto = F.sum("n").over(Window.partitionBy("place").orderBy(F.col("value").asc_nulls_first()))
        ranks = [(place, rank) for place, (i, q) in enumerate(places) for rank in {math.floor(q * (sizes[i] - 1)), math.ceil(q * (sizes[i] - 1))}]
        wanted = F.broadcast(df.sparkSession.createDataFrame(ranks, "place int, rank long"))
        held = {(r["place"], r["rank"]): r["value"] for r in counts.withColumn("upto", upto).join(wanted, "place")
                .filter("value IS NOT NULL AND rank >= upto - n AND rank < upto").collect()}
        missed = {}
        for place, (i, q) in enumerate(places):
            h = q * (sizes[i] - 1)
            low, high = held.get((place, math.floor(h))), held.get((place, math.ceil(h)))
            if low is None or high is None:
                # Among few values, the next rank can lie outside the bracket.
                missed[i, q] = -math.inf, math.inf
            else:
                result[i, q] = low if low == high else low + (h - math.floor(h)) * (high - low)
        brackets = missed
    return result


def _count_between(df: DataFrame, brackets: Sequence[tuple[str, float, float]]) -> DataFrame:
    """(place, value, n) per bracket, a column with a lowest and a highest value: how often each value
    inside occurs, and under a null value how many are below."""
    names = list(dict.fromkeys(name for name, _, _ in brackets))
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = np.zeros(len(brackets), np.int64)
        for batch in batches:
            columns = {name: batch.column(k).drop_null().to_numpy() for k, name in enumerate(names)}
            for place, (name, low, high) in enumerate(brackets):
                x = columns[name]
                under = x < low
                below[place] += under.sum()
                # Beyond every number comes NaN, which only an open bracket holds.
                values, n = np.unique(x[~under & ((x <= high) | (high == np.inf))], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), place), pa.int32()), pa.array(values, pa.float64()), pa.array(n, pa.int64())], ["place", "value", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(brackets)), pa.int32()), pa.nulls(len(brackets), pa.float64()), pa.array(below)], ["place", "value", "n"])

    values = df.select(*[F.col(f"`{name}`").cast("double").alias(f"c{k}") for k, name in enumerate(names)])
    return values.mapInArrow(count, "place int, value double, n long").groupBy("place", "value").agg(F.sum("n").alias("n"))


def histograms(df: DataFrame, cols: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width bin counts per numeric column, empty bins included, the last bin closed.

    A constant column gets the range [v - 0.5, v + 0.5]; a column without values has no rows. One
    aggregation finds the ranges. Each task then counts the bins of all columns in place and hands on
    one row per bin.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    x = [F.col(f"`{c}`").cast("double") for c in cols]
    ends = df.agg(*[F.struct(F.min(v).alias("low"), F.max(v).alias("high")) for v in x]).first()
    ranges = {c: (e["low"], e["high"]) if e["low"] < e["high"] else (e["low"] - 0.5, e["high"] + 0.5) for c, e in zip(cols, ends) if e["low"] is not None}
    grid = [(place, c, b, low + b * ((high - low) / bins), low + (b + 1) * ((high - low) / bins))
            for place, (c, (low, high)) in enumerate(ranges.items()) for b in range(bins)]
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ranges), bins), np.int64)
        for batch in batches:
            for place, (low, high) in enumerate(ranges.values()):
                bin_of = np.floor((batch.column(place).drop_null().to_numpy() - low) / ((high - low) / bins))
                counts[place] += np.bincount(np.minimum(bin_of, bins - 1).astype(np.int64), minlength=bins)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(ranges)), bins), pa.int32()),
                                          pa.array(np.tile(np.arange(bins), len(ranges)), pa.int32()), pa.array(counts.ravel())], ["place", "bin", "n"])

    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{k}") for k, c in enumerate(ranges)])
    counted = values.mapInArrow(count, "place int, bin int, n long").groupBy("place", "bin").agg(F.sum("n").alias("count"))
    return (df.sparkSession.createDataFrame(grid, "place int, column_name string, bin int, lower double, upper double")
            .join(counted, ["place", "bin"], "left").select("column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count")))


PAIR_STATS_SCHEMA = ("i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double, "
                     "xmin double, xmax double, ymin double, ymax double")


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of every ordered pair over pairwise-complete rows.

    One small aggregation gives each column's mean, used as a shift that keeps the sums of
    squares well conditioned. Each task then turns its Arrow batches into matrices and
    accumulates, for every pair at once, the count, shifted sums, sums of squares and cross
    products and the extremes over the rows where both values are present (a few matrix
    products per batch). The per-task results, 256 rows each for 16 columns, are summed by one
    small aggregation. r is null with fewer than two rows or a constant column, 1 on the diagonal.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    k = len(cols)
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    shift_row = values.agg(*[F.avg(f"c{i}").alias(f"m{i}") for i in range(k)]).collect()[0]
    shifts = [float(shift_row[f"m{i}"]) if shift_row[f"m{i}"] is not None else 0.0 for i in range(k)]
    ship_package(df.sparkSession)

    def partial_moments(batches):
        import pandas as pd
        acc = None
        ref = np.array(shifts)
        for b in batches:
            x = b.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            z = np.where(m, x - ref, 0.0)
            mf = m.astype("float64")
            big = np.where(m, x, np.inf)
            small = np.where(m, x, -np.inf)
            lo = np.full((k, k), np.inf)
            hi = np.full((k, k), -np.inf)
            for j in range(k):
                rows = m[:, j]
                if rows.any():
                    lo[:, j] = big[rows].min(axis=0)
                    hi[:, j] = small[rows].max(axis=0)
            part = {"n": mf.T @ mf, "sx": z.T @ mf, "sxx": (z * z).T @ mf, "sxy": z.T @ z, "lo": lo, "hi": hi}
            if acc is None:
                acc = part
            else:
                for key in ("n", "sx", "sxx", "sxy"):
                    acc[key] += part[key]
                acc["lo"] = np.minimum(acc["lo"], lo)
                acc["hi"] = np.maximum(acc["hi"], hi)
        if acc is None:
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": acc["n"].ravel(), "sx": acc["sx"].ravel(), "sy": acc["sx"].T.ravel(),
            "sxx": acc["sxx"].ravel(), "syy": acc["sxx"].T.ravel(), "sxy": acc["sxy"].ravel(),
            "xmin": acc["lo"].ravel(), "xmax": acc["hi"].ravel(),
            "ymin": acc["lo"].T.ravel(), "ymax": acc["hi"].T.ravel()})

    stats = (values.mapInPandas(partial_moments, PAIR_STATS_SCHEMA)
             .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
                                    F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
                                    F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax")))
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    defined = (n >= 2) & (F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax"))
    r = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(defined, cov / F.sqrt(vx * vy))
    names = F.array(*[F.lit(c) for c in cols])
    return stats.select(F.element_at(names, F.col("i") + 1).alias("x"), F.element_at(names, F.col("j") + 1).alias("y"),
                        r.alias("r"))


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Frequency of each non-null value, largest first (ties by value), with its 1-based position.
    One row per distinct value, so the position window runs on the small aggregate."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return ranked_small(counts, [F.col(count_col).desc(), F.col(col).asc()]).withColumn(
        "position", F.col("position").cast("int"))


def crosstab(df: DataFrame, row: str, col: str, count_col: str = "count", parts: int = 16) -> DataFrame:
    """Long-form contingency table over all (row value, column value) combinations, zeros included.

    Rows are counted once; both value lists come from the counts. The column values are dealt into
    ``parts``, each of which meets every row value in a task of its own.
    """
    seen = df.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_col))
    rows, columns = (seen.select(c).filter(F.col(c).isNotNull()).distinct() for c in (row, col))
    grid = (rows.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
            .join(columns.withColumn("_part", F.pmod(F.xxhash64(col), F.lit(parts)).cast("int")), "_part").drop("_part"))
    return (grid.join(seen, [row, col], "left")
            .select(row, col, F.coalesce(count_col, F.lit(0)).alias(count_col)))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value as text) for each distinct value of each column, null included."""
    return (df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(f"`{c}`").cast("string").alias("value")) for c in cols])))
            .distinct())


def head_tail(df: DataFrame, order: Sequence[str], n: int = 10, cols: Sequence[str] | None = None) -> DataFrame:
    """First and last n rows in ascending, nulls-first order; position 1 of the tail is the very
    last row. Both ends are top-n selections (per-task top-n, then a merge), not full sorts."""
    cols = list(cols) if cols is not None else list(order)
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    head = df.orderBy(*asc).limit(n).select(*cols)
    tail = df.orderBy(*desc).limit(n).select(*cols)
    return (head.select(F.lit("head").alias("end"), F.row_number().over(Window.orderBy(*asc)).alias("position"), *cols)
            .unionByName(tail.select(F.lit("tail").alias("end"),
                                     F.row_number().over(Window.orderBy(*desc)).alias("position"), *cols)))


def pair_counts(df: DataFrame, x: str, y: str, count_col: str = "count") -> DataFrame:
    """Occurrences of each observed (x, y) pair; rows with either null are left out."""
    return (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(x, y).agg(F.count(F.lit(1)).alias(count_col)))

