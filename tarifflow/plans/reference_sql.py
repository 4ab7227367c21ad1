"""Reference SQL (DuckDB dialect) stating what the preparation, GLM-scoring
and quote-validation queries return.

The views ``policies``, ``claims``, ``quote_requests`` and the model tables
are expected under their own names.  Tests run these statements with DuckDB
and compare them with the Spark queries; they are independent restatements,
not used by the library at run time.
"""

# Unicode White_Space as an RE2 character class (see functions.columns).
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EDGE = f"'^{_WS}+|{_WS}+$'"


def _clean(col: str, upper: bool = True) -> str:
    inner = f"regexp_replace({col}, {_EDGE}, '', 'g')"
    return f"upper({inner})" if upper else inner


# Layered relations from the delivered extracts to both marts, as CTEs.
MART_CHAIN = f"""
raw_freq AS (
  SELECT IDpol,
         CASE WHEN IDpol <= 24500 THEN 0 ELSE ClaimNb END AS ClaimNb,
         ClaimNb AS delivered_claim_nb,
         CASE WHEN isnan(Exposure) THEN NULL ELSE Exposure END AS Exposure,
         VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Area,
         CASE WHEN isnan(Density) THEN NULL ELSE Density END AS Density, Region,
         CASE WHEN IDpol <= 24500 THEN 1 ELSE 0 END AS claimnb_corrupted
  FROM policies),
raw_sev AS (
  SELECT IDpol, CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END AS ClaimAmount
  FROM claims),
stg_policies AS (
  SELECT IDpol AS policy_id,
         least(greatest(Exposure, 1e-3), 1.0) AS exposure,
         coalesce(greatest(ClaimNb, 0), 0) AS claim_nb,
         claimnb_corrupted,
         VehPower AS veh_power, VehAge AS veh_age,
         {_clean('VehBrand')} AS veh_brand, {_clean('VehGas')} AS veh_gas,
         DrivAge AS driv_age,
         coalesce(least(BonusMalus, 150), 150) AS bonus_malus,
         {_clean('Area')} AS area,
         ln(coalesce(greatest(Density, 1.0), 1.0)) AS log_density,
         {_clean('Region', upper=False)} AS region,
         delivered_claim_nb
  FROM raw_freq WHERE Exposure > 0),
p99 AS (
  SELECT quantile_cont(ClaimAmount, 0.99) AS p99 FROM raw_sev WHERE ClaimAmount > 0),
stg_claims AS (
  SELECT IDpol AS policy_id, ClaimAmount AS claim_amount_raw,
         least(ClaimAmount, p99) AS claim_amount,
         CASE WHEN ClaimAmount > p99 THEN 1 ELSE 0 END AS is_large_claim,
         p99 AS p99_threshold
  FROM raw_sev CROSS JOIN p99 WHERE ClaimAmount > 0),
claim_totals AS (
  SELECT policy_id, count(*) AS n_claims,
         sum(claim_amount) AS total_claim_amount,
         sum(claim_amount_raw) AS total_claim_amount_raw,
         avg(claim_amount) AS avg_claim_amount,
         max(claim_amount_raw) AS max_claim_amount,
         CAST(sum(is_large_claim) AS BIGINT) AS n_large_claims
  FROM stg_claims GROUP BY policy_id),
int_policy_claims AS (
  SELECT p.policy_id, p.exposure, p.claimnb_corrupted,
         CAST(CASE WHEN p.claimnb_corrupted = 1 THEN coalesce(t.n_claims, 0) ELSE p.claim_nb END
              AS BIGINT) AS claim_nb,
         coalesce(t.total_claim_amount, 0) AS total_claim_amount,
         coalesce(t.total_claim_amount_raw, 0) AS total_claim_amount_raw,
         t.avg_claim_amount, t.max_claim_amount,
         CAST(coalesce(t.n_large_claims, 0) AS BIGINT) AS n_large_claims,
         CASE WHEN t.policy_id IS NOT NULL THEN 1 ELSE 0 END AS has_claim,
         p.veh_power, p.veh_age, p.veh_brand, p.veh_gas, p.driv_age, p.bonus_malus,
         p.area, p.log_density, p.region
  FROM stg_policies p LEFT JOIN claim_totals t USING (policy_id)),
featured AS (
  SELECT *, driv_age * bonus_malus AS age_x_bonus,
         CASE WHEN driv_age < 25 THEN 1 ELSE 0 END AS is_young_driver,
         CASE WHEN driv_age > 70 THEN 1 ELSE 0 END AS is_senior_driver,
         CASE WHEN bonus_malus > 100 THEN 1 ELSE 0 END AS has_malus,
         CASE WHEN veh_age > 10 THEN 1 ELSE 0 END AS is_old_vehicle,
         CASE WHEN veh_power >= 9 THEN 1 ELSE 0 END AS is_high_power
  FROM int_policy_claims),
mart_freq AS (
  SELECT policy_id, claim_nb, exposure, ln(exposure) AS log_exposure,
         veh_power, veh_age, veh_brand, veh_gas, driv_age, bonus_malus, age_x_bonus, area,
         log_density, region, is_young_driver, is_senior_driver, has_malus, is_old_vehicle,
         is_high_power, claimnb_corrupted,
         CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(policy_id AS VARCHAR)), 1, 8)) AS BIGINT)
                   % 100 < 20 THEN 1 ELSE 0 END AS is_holdout
  FROM featured),
mart_sev AS (
  SELECT policy_id, avg_claim_amount, total_claim_amount, claim_nb,
         veh_power, veh_age, veh_brand, veh_gas, driv_age, bonus_malus, age_x_bonus, area,
         log_density, region, is_young_driver, is_senior_driver, has_malus, is_old_vehicle,
         is_high_power, n_large_claims,
         CASE WHEN n_large_claims > 0 THEN 1 ELSE 0 END AS has_large_claim
  FROM featured WHERE has_claim = 1 AND avg_claim_amount > 0)
"""


def _with(select: str) -> str:
    return f"WITH {MART_CHAIN}\n{select}"


FLAGGED_COUNTS = _with("SELECT IDpol, ClaimNb, claimnb_corrupted FROM raw_freq")

NORMALIZED_CATEGORIES = f"""
SELECT IDpol, {_clean('VehBrand')} AS veh_brand, {_clean('VehGas')} AS veh_gas,
       {_clean('Area')} AS area, {_clean('Region', upper=False)} AS region
FROM policies"""

STAGED_POLICIES = _with("""
SELECT policy_id, exposure, claim_nb, claimnb_corrupted, veh_power, veh_age, veh_brand, veh_gas,
       driv_age, bonus_malus, area, log_density, region FROM stg_policies""")

CLAIM_P99 = _with("SELECT p99 FROM p99")

STAGED_CLAIMS = _with("SELECT * FROM stg_claims")

CLAIMS_PER_POLICY = _with("SELECT * FROM claim_totals")

RECONCILED_COUNTS = _with("""
SELECT s.policy_id, s.delivered_claim_nb,
       CAST(coalesce(t.n_claims, 0) AS BIGINT) AS recounted_claim_nb
FROM stg_policies s LEFT JOIN claim_totals t USING (policy_id)
WHERE s.claimnb_corrupted = 1""")

POLICY_CLAIMS = _with("SELECT * FROM int_policy_claims")

FREQUENCY_MART = _with("SELECT * EXCLUDE (is_holdout) FROM mart_freq")

SEVERITY_MART = _with("SELECT * FROM mart_sev")

HOLDOUT_SPLIT = _with("SELECT policy_id, is_holdout FROM mart_freq")

CLAIM_RATE_LABEL = _with("SELECT policy_id, claim_nb / exposure AS claim_rate FROM mart_freq")

POLICY_PROFILE = """
SELECT count(*) AS n_rows, 12 AS n_columns,
       min(ClaimNb) AS min_claim_nb, max(ClaimNb) AS max_claim_nb,
       min(CASE WHEN isnan(Exposure) THEN NULL ELSE Exposure END) AS min_exposure,
       max(CASE WHEN isnan(Exposure) THEN NULL ELSE Exposure END) AS max_exposure,
       count(*) FILTER (WHERE IDpol <= 24500) AS n_corrupt
FROM policies"""

CLAIM_PROFILE = """
SELECT count(*) AS n_rows, 2 AS n_columns,
       min(CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END) AS min_amount,
       max(CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END) AS max_amount,
       count(DISTINCT IDpol) AS n_policies
FROM claims"""

FREQUENCY_PROFILE = _with("""
SELECT count(*) AS n_rows, avg(claim_nb) AS mean_claim_nb,
       avg(CASE WHEN claim_nb = 0 THEN 1.0 ELSE 0.0 END) AS share_no_claim
FROM mart_freq""")

SEVERITY_PROFILE = _with("""
SELECT count(*) AS n_rows, avg(avg_claim_amount) AS mean_avg_claim,
       quantile_cont(avg_claim_amount, 0.5) AS median_avg_claim,
       max(avg_claim_amount) AS max_avg_claim
FROM mart_sev""")

NOT_NULL_FAILURES = _with("""
SELECT 'raw_freq' AS table_name, c.column_name, r.IDpol
FROM raw_freq r, (VALUES ('IDpol'), ('Exposure'), ('ClaimNb')) c(column_name)
WHERE (c.column_name = 'IDpol' AND r.IDpol IS NULL)
   OR (c.column_name = 'Exposure' AND r.Exposure IS NULL)
   OR (c.column_name = 'ClaimNb' AND r.ClaimNb IS NULL)
UNION ALL
SELECT 'raw_sev', c.column_name, r.IDpol
FROM raw_sev r, (VALUES ('IDpol'), ('ClaimAmount')) c(column_name)
WHERE (c.column_name = 'IDpol' AND r.IDpol IS NULL)
   OR (c.column_name = 'ClaimAmount' AND r.ClaimAmount IS NULL)""")

DUPLICATE_POLICY_IDS = """
SELECT IDpol, count(*) AS n_rows FROM policies WHERE IDpol IS NOT NULL
GROUP BY IDpol HAVING count(*) > 1"""

UNACCEPTED_HAS_CLAIM = _with("""
SELECT has_claim, count(*) AS n_rows FROM int_policy_claims
WHERE has_claim IS NOT NULL AND has_claim NOT IN (0, 1) GROUP BY has_claim""")

ORPHAN_CLAIMS = """
SELECT c.IDpol, CASE WHEN isnan(c.ClaimAmount) THEN NULL ELSE c.ClaimAmount END AS ClaimAmount
FROM claims c WHERE NOT EXISTS (SELECT 1 FROM policies p WHERE p.IDpol = c.IDpol)"""

MART_ROW_COUNTS = _with("""
SELECT 'stg_policies' AS table_name, count(*) AS row_count FROM stg_policies
UNION ALL SELECT 'stg_claims', count(*) FROM stg_claims
UNION ALL SELECT 'int_policy_claims', count(*) FROM int_policy_claims
UNION ALL SELECT 'mart_freq_features', count(*) FROM mart_freq
UNION ALL SELECT 'mart_sev_features', count(*) FROM mart_sev""")

RAW_ROW_COUNTS = """
SELECT 'raw_freq' AS table_name, count(*) AS row_count FROM policies
UNION ALL SELECT 'raw_sev', count(*) FROM claims"""

POLICY_TABLE_COUNT = "SELECT 'policies' AS table_name, count(*) AS row_count FROM policies"


def _not_null(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {table}")


def _unique(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'unique' AS check_name, "
            f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1)) AS failures")


_TESTS = [
    _unique("raw_freq", "IDpol"), _not_null("raw_freq", "IDpol"),
    _not_null("raw_freq", "Exposure"), _not_null("raw_freq", "ClaimNb"),
    _not_null("raw_sev", "IDpol"), _not_null("raw_sev", "ClaimAmount"),
    _unique("stg_policies", "policy_id"),
    *[_not_null("stg_policies", c) for c in ("policy_id", "exposure", "claim_nb", "bonus_malus",
                                              "log_density")],
    *[_not_null("stg_claims", c) for c in ("policy_id", "claim_amount", "claim_amount_raw")],
    _unique("int_policy_claims", "policy_id"),
    *[_not_null("int_policy_claims", c) for c in ("policy_id", "claim_nb", "exposure", "has_claim")],
    "SELECT 'int_policy_claims', 'has_claim', 'accepted_values', (SELECT count(*) FROM (SELECT "
    "has_claim FROM int_policy_claims WHERE has_claim NOT IN (0, 1) GROUP BY has_claim))",
    _unique("mart_freq", "policy_id"),
    *[_not_null("mart_freq", c) for c in ("policy_id", "claim_nb", "exposure", "log_exposure")],
    _unique("mart_sev", "policy_id"),
    *[_not_null("mart_sev", c) for c in ("policy_id", "avg_claim_amount")],
]

DATA_TEST_REPORT = _with(
    "SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures FROM (\n"
    + "\nUNION ALL\n".join(_TESTS) + "\n) t").replace(
    "'mart_freq'", "'mart_freq_features'").replace("'mart_sev'", "'mart_sev_features'")

CATEGORY_RELATIVITIES = _with("""
, by_level AS (
  SELECT f.feature, f.level, count(*) AS n_policies, sum(exposure) AS exposure,
         CAST(sum(claim_nb) AS BIGINT) AS claim_nb
  FROM mart_freq, LATERAL (VALUES ('veh_brand', veh_brand), ('veh_gas', veh_gas), ('area', area),
                                   ('region', region)) f(feature, level)
  GROUP BY ALL),
sev_level AS (
  SELECT f.feature, f.level, count(*) AS n_severity, avg(avg_claim_amount) AS mean_severity
  FROM mart_sev, LATERAL (VALUES ('veh_brand', veh_brand), ('veh_gas', veh_gas), ('area', area),
                                  ('region', region)) f(feature, level)
  GROUP BY ALL),
base AS (SELECT sum(claim_nb) / sum(exposure) AS base FROM mart_freq)
SELECT b.feature, b.level, b.n_policies, b.exposure, b.claim_nb,
       b.claim_nb / b.exposure AS frequency, (b.claim_nb / b.exposure) / base.base AS relativity,
       CAST(coalesce(s.n_severity, 0) AS BIGINT) AS n_severity, s.mean_severity
FROM by_level b CROSS JOIN base
LEFT JOIN sev_level s ON s.feature = b.feature AND s.level IS NOT DISTINCT FROM b.level""").replace(
    "WITH \nraw_freq", "WITH raw_freq").replace(")\n\n, by_level", "),\nby_level")

AREA_PURE_PREMIUM = _with("""
, f AS (SELECT area, sum(claim_nb) / sum(exposure) AS annual_frequency
        FROM mart_freq WHERE area IS NOT NULL GROUP BY area),
s AS (SELECT area, avg(avg_claim_amount) AS mean_severity
      FROM mart_sev WHERE area IS NOT NULL GROUP BY area)
SELECT f.area, f.annual_frequency, s.mean_severity,
       f.annual_frequency * s.mean_severity AS pure_premium
FROM f LEFT JOIN s USING (area)""").replace(")\n\n, f AS", "),\nf AS")


def _glm_score(model: str, offset: bool) -> str:
    numeric = ["veh_power", "veh_age", "driv_age", "bonus_malus", "age_x_bonus", "log_density",
               "is_young_driver", "is_senior_driver", "has_malus", "is_old_vehicle",
               "is_high_power"]
    pivot = ",\n".join(f"max(CASE WHEN term = '{n}' AND level IS NULL THEN estimate END) AS b_{n}"
                       for n in numeric)
    linear = " + ".join(f"coalesce(b_{n}, 0) * m.{n}" for n in numeric)
    cats = ["veh_brand", "veh_gas", "area", "region"]
    joins = "\n".join(
        f"LEFT JOIN (SELECT level, estimate FROM glm_terms WHERE model = '{model}' "
        f"AND feature = '{c}' AND level IS NOT NULL) t_{c} ON t_{c}.level = m.{c}" for c in cats)
    cat_sum = " + ".join(f"coalesce(t_{c}.estimate, 0)" for c in cats)
    xb = f"(coalesce(b_const, 0) + {linear} + {cat_sum})"
    select = (f"m.policy_id, exp({xb}) AS annual_rate, exp({xb} + m.log_exposure) AS expected_claims"
              if offset else f"m.policy_id, exp({xb}) AS expected_cost")
    return _with(f"""
, coef AS (
  SELECT max(CASE WHEN term = 'const' THEN estimate END) AS b_const,
         {pivot}
  FROM glm_terms WHERE model = '{model}')
SELECT {select}
FROM mart_freq m CROSS JOIN coef
{joins}""").replace(")\n\n, coef AS", "),\ncoef AS")


GLM_FREQUENCY_SCORES = _glm_score("freq_glm", offset=True)
GLM_SEVERITY_SCORES = _glm_score("sev_glm", offset=False)

_FIELD_RULES = [
    ("veh_power", "veh_power IS NULL OR veh_power NOT BETWEEN 4 AND 15"),
    ("veh_age", "veh_age IS NULL OR veh_age NOT BETWEEN 0 AND 100"),
    ("veh_brand", "veh_brand IS NULL"),
    ("veh_gas", "veh_gas IS NULL"),
    ("driv_age", "driv_age IS NULL OR driv_age NOT BETWEEN 18 AND 100"),
    ("bonus_malus", "bonus_malus IS NULL OR bonus_malus NOT BETWEEN 50 AND 350"),
    ("area", "area IS NULL"),
    ("density", "density IS NULL OR isnan(density) OR density < 1"),
    ("region", "region IS NULL"),
    ("exposure", "isnan(coalesce(exposure, 1.0)) OR coalesce(exposure, 1.0) NOT BETWEEN 1e-3 AND 1"),
]

_ERRORS = "list_filter([" + ", ".join(
    f"CASE WHEN {rule} THEN '{name}' END" for name, rule in _FIELD_RULES) + "], lambda x: x IS NOT NULL)"

VALIDATED_REQUESTS = f"""
SELECT request_id, received_at, coalesce(exposure, 1.0) AS exposure,
       len({_ERRORS}) = 0 AS is_valid, {_ERRORS} AS errors
FROM quote_requests"""

QUOTE_FEATURES = f"""
WITH v AS ({VALIDATED_REQUESTS.replace('SELECT request_id, received_at,', 'SELECT *, ')})
SELECT request_id, received_at, veh_power, veh_age, {_clean('veh_brand')} AS veh_brand,
       {_clean('veh_gas')} AS veh_gas, driv_age, least(bonus_malus, 150) AS bonus_malus,
       driv_age * least(bonus_malus, 150) AS age_x_bonus, {_clean('area')} AS area,
       ln(greatest(density, 1.0)) AS log_density, {_clean('region', upper=False)} AS region,
       CASE WHEN driv_age < 25 THEN 1 ELSE 0 END AS is_young_driver,
       CASE WHEN driv_age > 70 THEN 1 ELSE 0 END AS is_senior_driver,
       CASE WHEN least(bonus_malus, 150) > 100 THEN 1 ELSE 0 END AS has_malus,
       CASE WHEN veh_age > 10 THEN 1 ELSE 0 END AS is_old_vehicle,
       CASE WHEN veh_power >= 9 THEN 1 ELSE 0 END AS is_high_power,
       exposure_v AS exposure
FROM (SELECT *, coalesce(exposure, 1.0) AS exposure_v FROM v) WHERE is_valid"""

HOLDOUT_SAMPLE = _with("""
SELECT policy_id, CAST(row_number() OVER (ORDER BY h, policy_id) AS INTEGER) AS sample_rank
FROM (SELECT DISTINCT policy_id,
             CAST(('0x' || substr(md5('42:' || CAST(policy_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
      FROM mart_freq WHERE is_holdout = 1)
ORDER BY h, policy_id LIMIT 2000""")

HOLDOUT_LOSS_COST = _with("""
SELECT f.policy_id, f.exposure, coalesce(s.total_claim_amount, 0) / f.exposure AS actual_loss_cost
FROM mart_freq f LEFT JOIN mart_sev s USING (policy_id) WHERE f.is_holdout = 1""")

DELIVERED_POLICIES = """
SELECT IDpol, ClaimNb, CASE WHEN isnan(Exposure) THEN NULL ELSE Exposure END AS Exposure,
       VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Area,
       CASE WHEN isnan(Density) THEN NULL ELSE Density END AS Density, Region
FROM policies"""

DELIVERED_CLAIMS = """
SELECT IDpol, CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END AS ClaimAmount
FROM claims"""
