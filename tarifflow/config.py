"""Fixed names and business constants of the pricing pipeline."""

# Delivered policy extract columns, in delivery order.
POLICY_COLUMNS = [
    "IDpol", "ClaimNb", "Exposure", "VehPower", "VehAge", "DrivAge",
    "BonusMalus", "VehBrand", "VehGas", "Area", "Density", "Region",
]
# Delivered claim extract columns.
CLAIM_COLUMNS = ["IDpol", "ClaimAmount"]

# Policies with an id up to this value belong to an old block whose
# delivered claim count does not match the claim records.
CORRUPT_ID_MAX = 24500

# Staging clamps.
EXPOSURE_MIN = 0.001
EXPOSURE_MAX = 1.0
BONUS_MALUS_CAP = 150
DENSITY_FLOOR = 1.0

# Quantile of positive claims used as the large-claim cap.
LARGE_CLAIM_QUANTILE = 0.99

# The 15 model features, in model order.
FEATURES = [
    "veh_power", "veh_age", "veh_brand", "veh_gas", "driv_age",
    "bonus_malus", "age_x_bonus", "area", "log_density", "region",
    "is_young_driver", "is_senior_driver", "has_malus", "is_old_vehicle",
    "is_high_power",
]
# Categorical features, in design order.
CATEGORICAL_FEATURES = ["veh_brand", "veh_gas", "area", "region"]
# Numeric features entering the GLMs linearly, in design order.
NUMERIC_FEATURES = [
    "veh_power", "veh_age", "driv_age", "bonus_malus", "age_x_bonus",
    "log_density", "is_young_driver", "is_senior_driver", "has_malus",
    "is_old_vehicle", "is_high_power",
]

# Holdout split: hash seed and holdout share in percent.
SPLIT_SEED = 42
HOLDOUT_PERCENT = 20

# Frequency-severity pairs, frequency model named first, in tie-break order.
COMBINATIONS = ["GLM x GLM", "GLM x LGBM", "LGBM x GLM", "LGBM x LGBM"]
DEFAULT_COMBINATION = "GLM x LGBM"

# Risk tiers on the unrounded exposure-scaled premium.
TIER_MEDIUM_FROM = 100.0
TIER_HIGH_FROM = 200.0

# Quote request bounds (inclusive).
QUOTE_BOUNDS = {
    "veh_power": (4, 15),
    "veh_age": (0, 100),
    "driv_age": (18, 100),
    "bonus_malus": (50, 350),
    "density": (1.0, None),
    "exposure": (0.001, 1.0),
}
# Order in which failing request fields are listed.
QUOTE_FIELDS = [
    "veh_power", "veh_age", "veh_brand", "veh_gas", "driv_age",
    "bonus_malus", "area", "density", "region", "exposure",
]

# A common policy, with which quotes are compared field by field.
REFERENCE_PROFILE = {
    "veh_power": 7, "veh_age": 3, "veh_brand": "B12", "veh_gas": "REGULAR", "driv_age": 45,
    "bonus_malus": 55, "area": "D", "density": 1500.0, "region": "R11",
}

# Deployed model names in the model tables.
FREQ_GLM, FREQ_GBM, SEV_GLM, SEV_GBM = "freq_glm", "freq_gbm", "sev_glm", "sev_gbm"
MODEL_TABLES = ["models", "glm_terms", "tree_levels", "tree_nodes"]
