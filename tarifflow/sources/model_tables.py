"""The deployed pricing bundle as four small tables.

``models`` (one row per model), ``glm_terms`` (GLM coefficients),
``tree_levels`` (ordinal category codes of the boosters) and ``tree_nodes``
(one row per node).  Scoring turns them into column expressions, so they are
read to the driver once; their size is checked against a fixed bound first
because they must never grow with the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.sources.raw import table_path

# Upper bound on the rows of any model table read to the driver.
MAX_MODEL_ROWS = 1_000_000

MODEL_KEYS = {
    "models": ["model"],
    "glm_terms": ["model", "term"],
    "tree_levels": ["model", "feature", "level"],
    "tree_nodes": ["model", "tree", "node"],
}


def load_model_tables(spark: SparkSession, data_dir: str,
                      models: list[str] | None = None) -> dict[str, DataFrame]:
    """The four model tables from ``data_dir``, optionally for some models only."""
    out = {}
    for name in config.MODEL_TABLES:
        df = spark.read.parquet(table_path(data_dir, name))
        if models is not None:
            df = df.filter(F.col("model").isin(*models))
        out[name] = df
    return out


def bounded_rows(df: DataFrame, what: str, limit: int = MAX_MODEL_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; not a model table")
    return rows


@dataclass
class Tree:
    nodes: dict[int, dict]

    def is_leaf(self, n: int) -> bool:
        return self.nodes[n]["feature"] is None


@dataclass
class Booster:
    name: str
    base_score: float
    feature_cols: list[str]
    levels: dict[str, dict[str, int]]
    trees: list[Tree] = field(default_factory=list)

    @property
    def n_nodes(self) -> int:
        return sum(len(t.nodes) for t in self.trees)


@dataclass
class Glm:
    name: str
    feature_cols: list[str]
    const: float
    numeric: dict[str, float]
    levels: dict[str, dict[str, float]]


class Bundle:
    """Driver-side view of the model tables, deduplicated by key."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables
        rows = {name: bounded_rows(df, name) for name, df in tables.items()}
        self.models = {r["model"]: r.asDict() for r in rows["models"]}
        self._terms: dict[str, dict[str, dict]] = {}
        for r in rows["glm_terms"]:
            self._terms.setdefault(r["model"], {})[r["term"]] = r.asDict()
        self._levels: dict[str, dict[str, dict[str, int]]] = {}
        for r in rows["tree_levels"]:
            self._levels.setdefault(r["model"], {}).setdefault(r["feature"], {})[r["level"]] = r["code"]
        self._nodes: dict[str, dict[int, dict[int, dict]]] = {}
        for r in rows["tree_nodes"]:
            self._nodes.setdefault(r["model"], {}).setdefault(r["tree"], {})[r["node"]] = r.asDict()

    def glm(self, name: str) -> Glm:
        terms = self._terms.get(name)
        if not terms:
            raise KeyError(f"no GLM terms for model {name!r}")
        const, numeric, levels = 0.0, {}, {}
        for t in terms.values():
            if t["term"] == "const":
                const = t["estimate"]
            elif t["feature"] in config.CATEGORICAL_FEATURES:
                # A category term without a level matches no row.
                if t["level"] is not None:
                    levels.setdefault(t["feature"], {})[t["level"]] = t["estimate"]
            elif t["feature"] is not None and t["level"] is None:
                numeric[t["feature"]] = t["estimate"]
        meta = self.models.get(name, {})
        return Glm(name, list(meta.get("feature_cols") or config.FEATURES), const, numeric, levels)

    def booster(self, name: str) -> Booster:
        if name not in self.models:
            raise KeyError(f"no model {name!r}")
        meta = self.models[name]
        trees = [Tree(self._nodes[name][t]) for t in sorted(self._nodes.get(name, {}))]
        return Booster(name, float(meta["base_score"] or 0.0),
                       list(meta.get("feature_cols") or config.FEATURES),
                       self._levels.get(name, {}), trees)


def load_bundle(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> Bundle:
    return Bundle(load_model_tables(spark, data_dir, models))


def identical(a: DataFrame, b: DataFrame) -> bool:
    """Same schema and same multiset of rows, doubles compared bit for bit."""
    if a.schema.simpleString() != b.schema.simpleString():
        return False

    def bits(df: DataFrame) -> DataFrame:
        # Doubles compare through their shortest round-trip text, which keeps
        # NaN, -0.0 and every distinct value apart.
        cols = []
        for name, dtype in df.dtypes:
            c = F.col(f"`{name}`")
            if dtype in ("double", "float"):
                c = c.cast("string")
            cols.append(c.alias(name))
        return df.select(*cols)

    diff1 = bits(a).exceptAll(bits(b))
    diff2 = bits(b).exceptAll(bits(a))
    return diff1.isEmpty() and diff2.isEmpty()
