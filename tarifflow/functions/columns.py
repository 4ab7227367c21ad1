"""Column expressions shared by the marts, the scorers and the quote path.

Everything here returns a ``Column`` so it stays inside whole-stage code
generation; nothing runs row-at-a-time in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarifflow import config

# Unicode White_Space characters (the property list of the Unicode standard):
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
EDGE_WHITE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; inner characters are kept."""
    return F.regexp_replace(col_(c), EDGE_WHITE_SPACE, "")


def clean_code(c: str | Column, upper: bool = True) -> Column:
    """Trimmed (and optionally upper-cased) category code; null stays null."""
    s = strip_edges(c)
    return F.upper(s) if upper else s


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN becomes SQL NULL (``NaN > 0`` is true in Spark)."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def capped_bonus_malus(c: str | Column) -> Column:
    """Bonus-malus capped at 150; NULL counts as 150 (``LEAST`` skips NULL)."""
    return F.coalesce(F.least(col_(c), F.lit(config.BONUS_MALUS_CAP)),
                      F.lit(config.BONUS_MALUS_CAP))


def log_density(c: str | Column) -> Column:
    """ln(max(density, 1)); NULL density gives 0."""
    return F.log(F.coalesce(F.greatest(col_(c), F.lit(config.DENSITY_FLOOR)),
                            F.lit(config.DENSITY_FLOOR)))


def clamped_exposure(c: str | Column) -> Column:
    return F.least(F.greatest(col_(c), F.lit(config.EXPOSURE_MIN)),
                   F.lit(config.EXPOSURE_MAX))


def derived_features(driv_age="driv_age", bonus_malus="bonus_malus",
                     veh_age="veh_age", veh_power="veh_power") -> dict[str, Column]:
    """The interaction and the five risk flags, keyed by output name."""
    da, bm, va, vp = col_(driv_age), col_(bonus_malus), col_(veh_age), col_(veh_power)
    return {
        "age_x_bonus": da * bm,
        "is_young_driver": flag(da < 25),
        "is_senior_driver": flag(da > 70),
        "has_malus": flag(bm > 100),
        "is_old_vehicle": flag(va > 10),
        "is_high_power": flag(vp >= 9),
    }


def split_hash(key: str | Column, seed: int = config.SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer."""
    text = F.concat(F.lit(f"{seed}:"), col_(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_holdout(key: str | Column, seed: int = config.SPLIT_SEED,
               percent: int = config.HOLDOUT_PERCENT) -> Column:
    return flag(split_hash(key, seed) % 100 < percent)


def risk_tier(premium: str | Column) -> Column:
    """LOW below 100, MEDIUM below 200, HIGH from 200; NULL stays NULL."""
    p = col_(premium)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < config.TIER_MEDIUM_FROM, F.lit("LOW"))
            .when(p < config.TIER_HIGH_FROM, F.lit("MEDIUM"))
            .otherwise(F.lit("HIGH")))
