"""Learned analyses: checked by held-out accuracy, brute force or properties."""

import numpy as np

from agora.plans import  trends


def test_forecast_extends_fitted_line(spark, sf001):
    out = trends.monthly_revenue_forecast(spark, sf001, horizon=3).toPandas()
    assert set(out.groupby("scope").size()) == {3}
    series = trends.monthly_revenue(spark, sf001).toPandas().dropna()
    idx = np.array([d.year * 12 + d.month for d in series.month], dtype=float)
    full = np.arange(idx.min(), idx.max() + 1)
    y = np.zeros(len(full))
    y[(idx - idx.min()).astype(int)] = series.revenue.astype(float)
    slope, intercept = np.polyfit(full, y, 1)
    overall = out[out.scope == "ALL"].sort_values("month")
    first = overall.iloc[0]
    x = first.month.year * 12 + first.month.month
    assert abs(float(first.forecast_revenue) - (intercept + slope * x)) < 0.01
