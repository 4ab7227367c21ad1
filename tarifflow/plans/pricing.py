"""Scoring jobs with the deployed bundle: predictions, premiums, evaluation.

``data_dir`` holds the delivered extracts and the four model tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.columns import risk_tier
from tarifflow.operators import evaluation, premium, scoring
from tarifflow.plans.preparation import build_marts
from tarifflow.plans.relations import Relations
from tarifflow.session import store_dir
from tarifflow.sources.model_tables import Bundle, load_bundle
from tarifflow.sources.store import read_table, write_table


def predict_glm_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    glm = load_bundle(spark, data_dir, [config.FREQ_GLM]).glm(config.FREQ_GLM)
    return scoring.predict_glm_frequency(Relations.load(spark, data_dir).mart_freq, glm)


def predict_glm_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    glm = load_bundle(spark, data_dir, [config.SEV_GLM]).glm(config.SEV_GLM)
    return scoring.predict_glm_severity(Relations.load(spark, data_dir).mart_freq, glm)


def predict_boosted_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    b = load_bundle(spark, data_dir, [config.FREQ_GBM]).booster(config.FREQ_GBM)
    return scoring.predict_boosted_frequency(Relations.load(spark, data_dir).mart_freq, b)


def predict_boosted_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    b = load_bundle(spark, data_dir, [config.SEV_GBM]).booster(config.SEV_GBM)
    return scoring.predict_boosted_severity(Relations.load(spark, data_dir).mart_freq, b)


def _predict_all(df: DataFrame, bundle: Bundle) -> DataFrame:
    return scoring.with_all_predictions(
        df, bundle.glm(config.FREQ_GLM), bundle.booster(config.FREQ_GBM),
        bundle.glm(config.SEV_GLM), bundle.booster(config.SEV_GBM))


def pure_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = load_bundle(spark, data_dir)
    return premium.pure_premium(_predict_all(Relations.load(spark, data_dir).mart_freq, bundle))


def scored_holdout(rel: Relations, bundle: Bundle) -> DataFrame:
    """Holdout frequency rows with the four predictions and observed loss cost."""
    hold = rel.split_freq().filter(F.col("is_holdout") == 1)
    return premium.actual_loss_cost(_predict_all(hold, bundle), rel.mart_sev)


def actual_loss_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = Relations.load(spark, data_dir)
    hold = rel.split_freq().filter(F.col("is_holdout") == 1)
    return premium.actual_loss_cost(hold, rel.mart_sev).select(
        "policy_id", "exposure", "actual_loss_cost")


def evaluate_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = Relations.load(spark, data_dir)
    return premium.evaluate_combinations(scored_holdout(rel, load_bundle(spark, data_dir)))


def stored_scored_holdout(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Score the holdout once, store it and read it back.

    The evaluation, the histogram and the scatter all reread these few
    columns instead of re-running four scorers each; the stored table also
    cuts the lineage for recovery from lost executors.
    """
    root = store or store_dir(spark, data_dir)
    rel = Relations.load(spark, data_dir)
    scored = scored_holdout(rel, load_bundle(spark, data_dir)).select(
        "policy_id", "exposure", "actual_loss_cost", "f_GLM", "f_LGBM", "s_GLM", "s_LGBM")
    write_table(scored, root, "holdout_scores")
    return read_table(spark, root, "holdout_scores")


def _best(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str, float]:
    scored = stored_scored_holdout(spark, data_dir)
    best, rmse = premium.pick_best(premium.evaluate_combinations(scored))
    return scored, best, rmse


def best_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    _, best, rmse = _best(spark, data_dir)
    return spark.createDataFrame([(best, rmse)], "best_combination string, rmse double")


def premium_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, best, _ = _best(spark, data_dir)
    return premium.premium_histogram(scored, best)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, best, _ = _best(spark, data_dir)
    return premium.actual_vs_predicted(scored, best)


def premium_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = load_bundle(spark, data_dir)
    return premium.premium_distribution(_predict_all(Relations.load(spark, data_dir).mart_freq, bundle))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = Relations.load(spark, data_dir)
    bundle = load_bundle(spark, data_dir)
    fhold = rel.split_freq().filter(F.col("is_holdout") == 1)
    f = _predict_all(fhold, bundle).select(
        "claim_nb", (F.col("f_GLM") * F.col("exposure")).alias("mu_GLM"),
        (F.col("f_LGBM") * F.col("exposure")).alias("mu_LGBM"))
    shold = rel.split_sev().filter(F.col("is_holdout") == 1)
    s = _predict_all(shold, bundle).select(
        "avg_claim_amount", F.col("s_GLM").alias("mu_GLM"), F.col("s_LGBM").alias("mu_LGBM"))
    return evaluation.comparison_from(evaluation.frequency_sums(f).unionByName(evaluation.severity_sums(s)))


def early_stopping(spark: SparkSession, data_dir: str, patience: int = 30) -> DataFrame:
    rel = Relations.load(spark, data_dir)
    bundle = load_bundle(spark, data_dir, [config.FREQ_GBM, config.SEV_GBM])
    fhold = (rel.split_freq().filter(F.col("is_holdout") == 1)
             .withColumn("claim_rate", F.col("claim_nb") / F.col("exposure")))
    shold = rel.split_sev().filter(F.col("is_holdout") == 1)
    f_losses = evaluation.round_losses(fhold, bundle.booster(config.FREQ_GBM), "claim_rate", "poisson", patience)
    s_losses = evaluation.round_losses(shold, bundle.booster(config.SEV_GBM), "avg_claim_amount", "gamma", patience)
    return evaluation.early_stopping_table(spark, config.FREQ_GBM, f_losses, patience).unionByName(
        evaluation.early_stopping_table(spark, config.SEV_GBM, s_losses, patience))


def priced(df: DataFrame, bundle: Bundle, combination: str) -> DataFrame:
    """Pair predictions, exposure-scaled premium and risk tier."""
    p = scoring.pair_scores(df, bundle, combination)
    prem = F.col("expected_claim_freq") * F.col("expected_claim_cost") * F.col("exposure")
    return p.withColumn("pure_premium_annual", prem).withColumn(
        "risk_tier", risk_tier("pure_premium_annual"))


def score_portfolio(spark: SparkSession, data_dir: str, combination: str = config.DEFAULT_COMBINATION,
                    store: str | None = None) -> DataFrame:
    """Build the marts, price every policy with the pair and store the result."""
    root = store or store_dir(spark, data_dir)
    build_marts(Relations.load(spark, data_dir), root)
    bundle = load_bundle(spark, data_dir)
    mart = read_table(spark, root, "mart_freq_features")
    out = priced(mart, bundle, combination).select(
        "policy_id", "expected_claim_freq", "expected_claim_cost", "pure_premium_annual", "risk_tier")
    write_table(out, root, "scored_portfolio")
    return read_table(spark, root, "scored_portfolio")
