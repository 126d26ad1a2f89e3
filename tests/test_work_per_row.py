"""Tests that full-scan operations avoid unnecessary per-row overhead. All data is synthetic."""

import pytest

from tallyhouse.operators.linear_models import fit_linear
from tests.support import get_physical_plan, rows, settings


def test_least_squares_on_six_features_uses_whole_stage_codegen(spark, monkeypatch):
    features = [f"x{i}" for i in range(6)]
    train = spark.range(5_000).selectExpr(
        *(f"1000000000 + pmod(hash(id, '{name}'), 50) AS {name}" for name in features),
        "3D * (x0 - x5) + 2D * (x1 - x4) AS y",
    )
    plans, original_first = [], type(train).first
    monkeypatch.setattr(
        type(train),
        "first",
        lambda df: plans.append(get_physical_plan(df)) or original_first(df),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        model = fit_linear(train, features, "y")
    assert list(model.coefficients.values()) == pytest.approx(
        [3, 2, 0, 0, -2, -3], abs=1e-7
    )
    assert {plan.count("* HashAggregate") for plan in plans} == {2}
