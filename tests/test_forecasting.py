"""Segments and forecasts against recomputation on sf0.001."""

import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from ledgerloom.plans import forecasting
from ledgerloom.plans.load import ExportLoad
from ledgerloom.sources.exports import read_export_lines


@pytest.fixture(scope="module")
def load(spark, data_root):
    return ExportLoad(read_export_lines(spark, os.path.join(data_root, "sf0.001", "export_lines.parquet")))


@pytest.fixture(scope="module")
def fact(load):
    return load.fact_order_detail.join(load.dim_product.select("ProductID", "ProductUnitPrice"), "ProductID").join(
        load.customer_attributes.select("CustomerID", "Region"), "CustomerID"
    ).collect()


def test_next_order_date_is_last_plus_mean_gap(load, fact):
    days = defaultdict(set)
    for r in fact:
        days[r.CustomerID].add(r.OrderDate)
    got = {r.CustomerID: r for r in forecasting.next_order_date_prediction(load).collect()}
    end = max(max(d) for d in days.values())
    gap = {c: (max(d) - min(d)).days / (len(d) - 1) for c, d in days.items() if len(d) >= 2}
    want = {c for c in got if c in gap}
    assert set(got) == want and all(r.predicted_next_order_date > end for r in got.values())
    assert {c for c in gap if max(days[c]) + timedelta(days=int(gap[c]) - 1) > end} <= want
    for c in want:
        d = sorted(days[c])
        mean = (d[-1] - d[0]).days / (len(d) - 1)
        assert got[c].last_order_date == d[-1]
        assert abs(got[c].predicted_next_order_date - (d[-1] + timedelta(days=round(mean)))) <= timedelta(days=1)


def test_forecast_extends_each_region_trend(load, fact):
    monthly = defaultdict(float)
    for r in fact:
        monthly[(r.Region, r.OrderDate.year * 12 + r.OrderDate.month - 1)] += float(r.ProductUnitPrice * r.QuantityOrdered)
    last = max(m for _, m in monthly)
    rows = forecasting.monthly_revenue_forecast(load, horizon=2).collect()
    assert {r.Region for r in rows} == {reg for reg, _ in monthly}
    for r in rows:
        first = min(m for reg, m in monthly if reg == r.Region)
        pts = [(m, monthly.get((r.Region, m), 0.0)) for m in range(first, last + 1)]
        m = r.Year * 12 + r.Month - 1
        assert last < m <= last + 2
        if len(pts) >= 2:
            slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
            assert r.forecast_total == pytest.approx(max(intercept + slope * m, 0.0), rel=1e-6, abs=0.01)


def test_segments_cover_customers_and_are_stable(load):
    first = {r.CustomerID: r.segment for r in forecasting.customer_kmeans_segments(load, k=3).collect()}
    again = {r.CustomerID: r.segment for r in forecasting.customer_kmeans_segments(load, k=3).collect()}
    assert first == again
    assert set(first.values()) <= {0, 1, 2} and len(set(first.values())) > 1
    assert len(first) == load.map_customer.count()
