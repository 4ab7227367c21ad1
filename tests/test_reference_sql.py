"""Spark queries against independent DuckDB statements of their results."""

import pytest

from tarifflow.plans import modelling, reference_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_area_pure_premium_matches_closed_form(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    # The fitted one-factor GLMs reproduce the closed forms to IRLS tolerance.
    assert_same(modelling.area_pure_premium(spark, data_dir), duck(data_dir),
                reference_sql.AREA_PURE_PREMIUM, digits=6)
