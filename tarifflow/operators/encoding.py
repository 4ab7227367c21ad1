"""Design matrices and ordinal codes learned on training rows.

Levels are collected once per category (a bounded, checked list) and every
row is then encoded by column expressions.  Each category column is read
once per row: a one-hot block is built with ``transform`` over the level
index, so the optimizer never copies an expensive cleaned column into one
comparison per level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators.scoring import level_code, level_value

# MLlib's normal-equation solver accepts at most this many design columns.
MAX_DESIGN_COLUMNS = 4096


def training_levels(df: DataFrame, features=config.CATEGORICAL_FEATURES,
                    limit: int = MAX_DESIGN_COLUMNS) -> dict[str, list[str]]:
    """Distinct non-NULL levels per category, sorted by code point."""
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in features])).alias("t")
    ).select("t.*").filter(F.col("level").isNotNull()).distinct()
    rows = exploded.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} category levels; too many for a design matrix")
    out = {f: [] for f in features}
    for r in rows:
        out[r["feature"]].append(r["level"])
    # Python compares str by code point, the order Spark uses for UTF-8 text.
    return {f: sorted(v) for f, v in out.items()}


def _one_hot(idx: Column):
    """Lambda for ``transform``: 1.0 at the level's 1-based index, else 0.0."""
    return lambda k: F.when(idx == k, F.lit(1.0)).otherwise(F.lit(0.0))


@dataclass
class Design:
    """Ordered design columns: const, numerics, then indicator levels."""
    numeric: list[str]
    levels: dict[str, list[str]]      # indicator levels per category (baseline dropped)

    @classmethod
    def from_levels(cls, levels: dict[str, list[str]], numeric=config.NUMERIC_FEATURES) -> "Design":
        return cls(list(numeric), {f: v[1:] for f, v in levels.items()})

    def terms(self) -> list[tuple[str, str | None, str | None]]:
        out = [("const", None, None)] + [(n, n, None) for n in self.numeric]
        for f in config.CATEGORICAL_FEATURES:
            for lv in self.levels.get(f, []):
                out.append((f"{f}_{lv}", f, lv))
        return out

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, t, f, lv) for i, (t, f, lv) in enumerate(self.terms())]
        return spark.createDataFrame(rows, "position int, term string, feature string, level string")

    def vector(self) -> Column:
        """The design row as array<double>: 1, numerics, one-hot blocks."""
        parts = [F.array(F.lit(1.0), *[F.col(n).cast("double") for n in self.numeric])]
        for f in config.CATEGORICAL_FEATURES:
            lv = self.levels.get(f, [])
            if not lv:
                continue
            idx = level_value(F.col(f), {l: i + 1 for i, l in enumerate(lv)}, 0.0)
            parts.append(F.transform(F.sequence(F.lit(1), F.lit(len(lv))), _one_hot(idx)))
        return F.concat(*parts)

    def places(self) -> dict[str, Column]:
        """Per category, the position in ``terms`` of the only indicator that is 1; -1 if none is.

        With the numerics these few values say all of a design row, however many levels there are.
        """
        at = {f: {} for f in self.levels}
        for i, (_, f, lv) in enumerate(self.terms()):
            if lv is not None:
                at[f][lv] = i
        return {f: level_value(F.col(f), levels, -1).cast("int") for f, levels in at.items()}

    def subset(self, keep: list[bool]) -> "KeptDesign":
        return KeptDesign(self, keep)


@dataclass
class KeptDesign:
    """A design with some (constant) columns left out."""
    design: Design
    keep: list[bool]

    def terms(self):
        return [t for t, k in zip(self.design.terms(), self.keep) if k]

    def vector(self) -> Column:
        return self.pick(self.design.vector())

    def pick(self, full: Column) -> Column:
        """The kept positions of a full design array."""
        if all(self.keep):
            return full
        pos = F.array(*[F.lit(i + 1) for i, k in enumerate(self.keep) if k])
        # One reference to the full array; the kept positions are a literal list.
        return F.filter(full, lambda x, i: F.array_contains(pos, i + 1))


def constant_columns(df: DataFrame, x: str = "x") -> list[bool]:
    """Per design position, True when the column varies over the rows (const kept)."""
    n = df.select(F.size(F.col(x)).alias("n")).first()
    if n is None:
        return []
    width = n["n"]
    stats = df.agg(*[F.min(F.col(x)[i]).alias(f"lo{i}") for i in range(width)],
                   *[F.max(F.col(x)[i]).alias(f"hi{i}") for i in range(width)]).first()
    return [i == 0 or stats[f"lo{i}"] != stats[f"hi{i}"] for i in range(width)]


def level_table(df: DataFrame, features=config.CATEGORICAL_FEATURES) -> DataFrame:
    """feature, level and code of every distinct non-NULL level, coded 0..k-1 by code point."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in features])
    levels = df.select(F.inline(pairs)).filter(F.col("level").isNotNull()).distinct()
    rank = F.row_number().over(Window.partitionBy("feature").orderBy("level"))
    return levels.select("feature", "level", (rank - 1).cast("int").alias("code"))


def with_level_codes(df: DataFrame, levels: DataFrame, features=config.CATEGORICAL_FEATURES) -> DataFrame:
    """Append ``<feature>_code`` per category by joining a level table, however many levels it has.

    An unseen level gets -1; NULL stays NULL.  A stored ``levels`` table has a known size, so
    Spark broadcasts it only when it is small.
    """
    for f in features:
        codes = levels.filter(F.col("feature") == f).select(F.col("level").alias("_level"), F.col("code").alias("_code"))
        df = (df.join(codes, F.col(f) == F.col("_level"), "left")
              .withColumn(f"{f}_code", F.when(F.col(f).isNotNull(), F.coalesce("_code", F.lit(-1)))).drop("_level", "_code"))
    return df


def ordinal_codes(df: DataFrame, levels: dict[str, list[str]]) -> dict[str, Column]:
    """Codes 0..k-1 by code point; -1 for unseen levels; NULL stays NULL."""
    return {f"{f}_code": level_code(F.col(f), {l: i for i, l in enumerate(lv)}).cast("int")
            for f, lv in levels.items()}
