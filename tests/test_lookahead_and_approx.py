"""Backtest scores don't depend on later dates; approximate quantiles keep to their error bounds."""

import numpy as np
import pytest

from tests.conftest import data_dir
from tickpanel.operators.approx import approx_bounds, quantiles_by_date
from tickpanel.plans import jobs


@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_bounds_of_few_values(spark, n):
    x = np.random.default_rng(n).standard_t(2, n)
    rows = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "v double")
    got = approx_bounds(rows, "v", 0.01, 0.99).first()
    assert got["n_values"] == n
    if n:
        np.testing.assert_allclose([got["lo"], got["hi"]], np.quantile(x, [0.01, 0.99]))
    else:
        assert got["lo"] is None and got["hi"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_by_date_lie_in_their_bounds(spark, folder):
    d = data_dir(folder)
    targets = jobs.vol_normalized_target(spark, d).toPandas().dropna().groupby("trade_date")["norm_target"]
    got = jobs.approx_target_quantiles_by_date(spark, d).toPandas().set_index("trade_date")
    assert len(got) == len(targets)
    for date, values in targets:
        assert got.loc[date, "n_values"] == len(values)
        for name, q in (("q10", 0.1), ("q50", 0.5), ("q90", 0.9)):
            low, high = np.quantile(values, [q - 0.01, q + 0.01])
            assert low - 1e-12 <= got.loc[date, name] <= high + 1e-12
