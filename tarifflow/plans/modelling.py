"""GLM jobs on the marts: design, encodings, fits, fit statistics and the
one-factor analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators import encoding, glm, marts
from tarifflow.operators.scoring import glm_linear_predictor
from tarifflow.plans.relations import Relations
from tarifflow.session import store_dir
from tarifflow.sources.store import read_table, write_table


def frequency_training(rel: Relations) -> DataFrame:
    """Training rows of the frequency models: no holdout, no NULL feature."""
    return marts.complete_features(rel.split_freq().filter(F.col("is_holdout") == 0))


def severity_training(rel: Relations) -> DataFrame:
    return marts.complete_features(rel.split_sev().filter(F.col("is_holdout") == 0))


def _design(rel: Relations) -> encoding.Design:
    return encoding.Design.from_levels(encoding.training_levels(frequency_training(rel)))


def one_hot_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return _design(Relations.load(spark, data_dir)).table(spark)


def align_design(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = Relations.load(spark, data_dir)
    design = _design(rel)
    hold = rel.split_freq().filter(F.col("is_holdout") == 1)
    return hold.select("policy_id", design.vector().alias("x"))


def ordinal_encode(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every policy's category codes; the levels learnt on training rows are stored as a table."""
    root = store or store_dir(spark, data_dir)
    freq = Relations.load(spark, data_dir).split_freq()
    write_table(encoding.level_table(freq.filter(F.col("is_holdout") == 0)), root, "ordinal_levels")
    coded = encoding.with_level_codes(freq, read_table(spark, root, "ordinal_levels"))
    return coded.select("policy_id", *[f"{f}_code" for f in config.CATEGORICAL_FEATURES])


def fit_frequency_glm(rel: Relations) -> glm.FittedGlm:
    return glm.fit_glm(frequency_training(rel), "claim_nb", "poisson", offset="log_exposure")


def fit_severity_glm(rel: Relations) -> glm.FittedGlm:
    return glm.fit_glm(severity_training(rel), "avg_claim_amount", "gamma")


def fit_poisson_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_frequency_glm(Relations.load(spark, data_dir)).coefficient_table(spark)


def fit_gamma_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_severity_glm(Relations.load(spark, data_dir)).coefficient_table(spark)


def glm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = Relations.load(spark, data_dir)
    f_train, s_train = frequency_training(rel), severity_training(rel)
    f = glm.poisson_summary(f_train, glm.fit_glm(f_train, "claim_nb", "poisson", offset="log_exposure"))
    s = glm.gamma_summary(s_train, glm.fit_glm(s_train, "avg_claim_amount", "gamma"))
    rows = [(name, d["n_rows"], d["n_params"], d["deviance"], d["aic"], d["converged"])
            for name, d in ((config.FREQ_GLM, f), (config.SEV_GLM, s))]
    return spark.createDataFrame(
        rows, "model string, n_rows bigint, n_params int, deviance double, aic double, converged boolean")


def area_pure_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual pure premium per area from one-factor Poisson and Gamma GLMs."""
    rel = Relations.load(spark, data_dir)
    freq = rel.mart_freq.filter(F.col("area").isNotNull())
    sev = rel.mart_sev.filter(F.col("area").isNotNull())
    f = glm.fit_glm(freq, "claim_nb", "poisson", offset="log_exposure", numeric=[],
                    categories=["area"])
    s = glm.fit_glm(sev, "avg_claim_amount", "gamma", numeric=[], categories=["area"])
    seen = s.levels.get("area", [])
    areas = freq.select("area").distinct()
    sev_rate = F.exp(glm_linear_predictor(s.as_glm("sev")))
    return areas.select(
        "area",
        F.exp(glm_linear_predictor(f.as_glm("freq"))).alias("annual_frequency"),
        F.when(F.col("area").isin(*seen), sev_rate).alias("mean_severity"),
    ).withColumn("pure_premium", F.col("annual_frequency") * F.col("mean_severity"))


def one_factor_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure, claims, frequency, relativity and mean severity per level."""
    rel = Relations.load(spark, data_dir)

    def by_level(df: DataFrame, aggs) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level"))
                          for f in config.CATEGORICAL_FEATURES])
        return (df.select(F.inline(pairs), *[c for c in df.columns
                                             if c not in config.CATEGORICAL_FEATURES])
                  .groupBy("feature", "level").agg(*aggs))

    freq = by_level(rel.mart_freq, [F.count(F.lit(1)).alias("n_policies"),
                                    F.sum("exposure").alias("exposure"),
                                    F.sum("claim_nb").alias("claim_nb")])
    sev = by_level(rel.mart_sev, [F.count(F.lit(1)).alias("n_severity"),
                                  F.avg("avg_claim_amount").alias("mean_severity")])
    portfolio = rel.mart_freq.agg((F.sum("claim_nb") / F.sum("exposure")).alias("_base"))
    joined = freq.join(sev, (freq["feature"] == sev["feature"])
                       & freq["level"].eqNullSafe(sev["level"]), "left")
    return joined.crossJoin(portfolio).select(
        freq["feature"], freq["level"], "n_policies", "exposure",
        F.col("claim_nb").cast("bigint").alias("claim_nb"),
        (F.col("claim_nb") / F.col("exposure")).alias("frequency"),
        F.try_divide(F.col("claim_nb") / F.col("exposure"), F.col("_base")).alias("relativity"),
        F.coalesce(F.col("n_severity"), F.lit(0)).cast("bigint").alias("n_severity"),
        "mean_severity")
