"""Jobs with which a pricing team reviews its tariff: risk factors, rebasing on
new claims, the certainty of a model choice, drift of requests and the reasons
behind a quote.

``data_dir`` holds the delivered extracts, the request log and the deployed
model tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators import drift, glm, quoting, rating, recalibration, resampling
from tarifflow.plans.modelling import fit_frequency_glm, fit_severity_glm, frequency_training, severity_training
from tarifflow.plans.preparation import build_marts
from tarifflow.plans.pricing import priced, stored_scored_holdout
from tarifflow.plans.relations import Relations, StoredMarts
from tarifflow.session import store_dir
from tarifflow.sources.model_tables import load_bundle, load_model_tables
from tarifflow.sources.requests import load_requests
from tarifflow.sources.store import read_table, write_table


def stored_marts(spark: SparkSession, data_dir: str, root: str) -> StoredMarts:
    build_marts(Relations.load(spark, data_dir), root)
    return StoredMarts(read_table(spark, root, "mart_freq_features"), read_table(spark, root, "mart_sev_features"))


def rating_factors(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The tariff table: every GLM term's risk factor with its 95% confidence interval."""
    marts = stored_marts(spark, data_dir, store or store_dir(spark, data_dir))
    claims, costs = frequency_training(marts), severity_training(marts)
    f, s = fit_frequency_glm(marts), fit_severity_glm(marts)
    spread = glm.gamma_summary(costs, s)["dispersion"]
    return rating.rating_factors(spark, config.FREQ_GLM, f, claims, glm.fitted_mean(claims, f.as_glm("fit"), "log_exposure")).unionByName(
        rating.rating_factors(spark, config.SEV_GLM, s, costs, F.lit(1 / spread) if spread else None))


def recalibrate_tariff(spark: SparkSession, data_dir: str, combination: str = config.DEFAULT_COMBINATION,
                       store: str | None = None) -> DataFrame:
    """Rebase the deployed tariff so that expected claims equal observed ones at every category level.

    Stores the factors and the recalibrated portfolio; the deployed model tables stay as they are.
    """
    root = store or store_dir(spark, data_dir)
    bundle = load_bundle(spark, data_dir)
    book = priced(stored_marts(spark, data_dir, root).mart_freq, bundle, combination).filter("pure_premium_annual is not null")
    write_table(book.select("policy_id", *config.CATEGORICAL_FEATURES, "exposure", "claim_nb", "expected_claim_freq",
                            "expected_claim_cost"), root, "deployed_prices")
    book = read_table(spark, root, "deployed_prices")
    factors = recalibration.level_factors(book, bundle.glm(config.FREQ_GLM))
    write_table(spark.createDataFrame([(f, lv, v) for f, known in factors.items() for lv, v in known.items()],
                                      "feature string, level string, factor double"), root, "recalibration_factors")
    frequency = F.col("expected_claim_freq") * recalibration.factor_of_row(factors)
    write_table(book.withColumn("recalibrated_freq", frequency).select(
        "policy_id", "expected_claim_freq", "expected_claim_cost", "recalibrated_freq",
        (F.col("recalibrated_freq") * F.col("expected_claim_cost") * F.col("exposure")).alias("recalibrated_premium")),
        root, "recalibrated_portfolio")
    return read_table(spark, root, "recalibrated_portfolio")


def confirm_best_pair(spark: SparkSession, data_dir: str, resamples: int = 1000, store: str | None = None) -> DataFrame:
    """Whether the best model pair leads by more than chance on the holdout."""
    return resampling.confirm_best_pair(stored_scored_holdout(spark, data_dir, store), resamples)


def quote_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drift of the requests' features from the portfolio, and levels that the tariff doesn't know."""
    asked = quoting.featurize(quoting.validate_requests(load_requests(spark, data_dir))).filter("is_valid")
    known = load_model_tables(spark, data_dir, [config.FREQ_GBM])["tree_levels"]
    return drift.quote_drift(Relations.load(spark, data_dir).mart_freq, asked, known)


def explain_quotes(spark: SparkSession, data_dir: str, combination: str = config.DEFAULT_COMBINATION) -> DataFrame:
    """How much each detail of a request raises or lowers its premium against the reference profile."""
    return quoting.explain_quotes(load_requests(spark, data_dir), load_bundle(spark, data_dir), combination=combination)
