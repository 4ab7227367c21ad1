"""Risk factors of a fitted GLM with their uncertainty.

The information matrix is a sum over the training rows.  Tasks add it up from
sparse design rows (the numerics and one position a category), so a row costs
the same however many levels the categories have, and only the sums are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.operators.encoding import Design
from tarifflow.operators.glm import NO_CLAIM_ESTIMATE, FittedGlm

# Normal quantile of a two-sided 95% interval.
NORMAL_95 = 1.959964
FACTORS = "model string, term string, estimate double, std_error double, has_limit boolean"


def weighted_products(rows: DataFrame, design: Design, weight: Column) -> np.ndarray:
    """Sum over the rows of weight * x_j * x_k for all pairs of design columns."""
    n_terms, n_numeric = len(design.terms()), 1 + len(design.numeric)
    data = rows.select(weight.cast("double").alias("weight"), F.lit(1.0).alias("const"),
                       *[F.col(n).cast("double").alias(n) for n in design.numeric],
                       *[c.cast("double").alias(f"at_{f}") for f, c in design.places().items()])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Position -1, a row without an indicator, falls into an extra last row and column.
        total = np.zeros((n_terms + 1, n_terms + 1))
        for batch in batches:
            values = batch.to_numpy(dtype=float)
            w, x = values[:, 0], values[:, 1:1 + n_numeric]
            places = values[:, 1 + n_numeric:].T.astype(int)
            total[:n_numeric, :n_numeric] += (x * w[:, None]).T @ x
            for i, at in enumerate(places):
                np.add.at(total, (at[:, None], np.arange(n_numeric)), x * w[:, None])
                for other in places[:i + 1]:
                    np.add.at(total, (at, other), w)
        yield pd.DataFrame({"sums": [total.ravel()]})

    sums = data.mapInPandas(run, "sums array<double>").rdd.map(lambda r: np.array(r["sums"])).treeReduce(np.add)
    lower = np.tril(sums.reshape(n_terms + 1, n_terms + 1)[:n_terms, :n_terms])
    return lower + np.tril(lower, -1).T


def standard_errors(information: np.ndarray) -> np.ndarray:
    """Square roots of the inverse's diagonal; columns are brought to one scale first."""
    scale = 1 / np.sqrt(np.diag(information))
    inverse = np.linalg.pinv(information * np.outer(scale, scale), hermitian=True)
    return scale * np.sqrt(np.maximum(np.diag(inverse), 0))


def rating_factors(spark: SparkSession, model: str, fit: FittedGlm, rows: DataFrame, weight: Column | None) -> DataFrame:
    """Each term's multiplicative factor with its 95% confidence interval.

    ``weight`` is a row's share in the information matrix, or None where the dispersion is
    unknown and so are the errors.  A level without claims has the factor 0 and no interval.
    """
    terms = fit.design.terms()
    finite = [not (fit.family == "poisson" and lv is not None and e == NO_CLAIM_ESTIMATE)
              for (_, _, lv), e in zip(terms, fit.estimates)]
    errors = iter(())
    if weight is not None:
        kept = np.flatnonzero(fit.design.keep)[finite]
        errors = iter(standard_errors(weighted_products(rows, fit.design.design, weight)[np.ix_(kept, kept)]).tolist())
    table = [(model, t, e if ok else None, next(errors, None) if ok else None, not ok)
             for (t, _, _), e, ok in zip(terms, fit.estimates, finite)]
    b, margin = F.col("estimate"), NORMAL_95 * F.col("std_error")
    return spark.createDataFrame(table, FACTORS).select(
        "model", "term", "estimate", "std_error", F.when(F.col("has_limit"), F.lit(0.0)).otherwise(F.exp(b)).alias("factor"),
        F.exp(b - margin).alias("factor_low"), F.exp(b + margin).alias("factor_high"))
