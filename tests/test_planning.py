"""Customer segments and demand forecasts: close to the best grouping, and no worse than a plain average."""

import datetime as dt

import numpy as np
import pandas as pd

from tessera.plans.retail import jobs, planning


def _cost(points, labels):
    return sum(((points[labels == s] - points[labels == s].mean(0)) ** 2).sum() for s in set(labels))


def _plain_kmeans(points, k, start):
    random = np.random.default_rng(start)
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(100):
        labels = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[labels == s].mean(0) if (labels == s).any() else centres[s] for s in range(k)])
    return _cost(points, labels)


def test_segments_are_tight_and_ranked_by_spend(spark, sf0001):
    found = jobs.customer_segments(spark, sf0001).toPandas()
    assert found.customer_id.is_unique and (found.recency_days >= 0).all() and found.recency_days.min() == 0
    points = np.log1p(found[["recency_days", "invoices", "spend"]].astype(float).to_numpy())
    points /= points.std(0)
    labels = found.segment.to_numpy()
    assert _cost(points, labels) <= 1.1 * min(_plain_kmeans(points, 5, start) for start in range(30))
    centres = np.array([points[labels == s].mean(0) for s in range(1, 6)])
    assert (((points[:, None] - centres) ** 2).sum(2).argmin(1) + 1 == labels).mean() >= 0.99
    average = found.assign(spend=found.spend.astype(float)).groupby("segment").spend.mean()
    assert list(average.index) == [1, 2, 3, 4, 5] and average.is_monotonic_decreasing


def test_measures_equal_plain_counts(spark, odd):
    lines = pd.read_parquet(f"{odd}/retail_lines.parquet")
    lines = lines.dropna(subset=["invoice", "stock_code", "customer_id", "country", "price", "quantity"])
    lines = lines[(lines.price > 0) & (lines.quantity > 0)]
    lines["value"] = lines.quantity.astype(float) * lines.groupby("stock_code").price.transform("max").astype(float)
    dated = lines.dropna(subset=["invoice_date"])
    expected = dated.groupby("customer_id").agg(last=("invoice_date", "max"), invoices=("invoice", "nunique"), spend=("value", "sum"))
    found = jobs.customer_segments(spark, odd).toPandas().set_index("customer_id").sort_index()
    days = dated.invoice_date.max().normalize() - expected["last"].dt.normalize()
    assert list(found.index) == [int(c) for c in expected.index]
    assert list(found.recency_days) == list(days.dt.days) and list(found.invoices) == list(expected.invoices)
    np.testing.assert_allclose(found.spend.astype(float), expected.spend, rtol=1e-9)


def test_forecast_is_no_worse_than_the_average_week(spark, sf001):
    first = dt.date(2023, 12, 4)
    found = jobs.demand_forecast(spark, sf001).toPandas()
    lines = jobs.clean_sales(spark, sf001).select("stock_code", "quantity", "invoice_date").toPandas().dropna()
    age = (pd.Timestamp(first) - lines.invoice_date.dt.normalize()).dt.days
    average = lines[age > 0].groupby("stock_code").quantity.sum() * 7 / age.max()
    actual = lines[age <= 0].assign(week=(-age[age <= 0]) // 7).groupby(["stock_code", "week"]).quantity.sum()
    week = (pd.to_datetime(found.week_start) - pd.Timestamp(first)).dt.days // 7
    sold = np.array([actual.get(key, 0) for key in zip(found.product_code, week)])
    plain = found.product_code.map(average)
    assert len(found) == 4 * len(average)
    assert ((found.units - sold) ** 2).sum() <= 1.02 * ((plain - sold) ** 2).sum()
    assert 0.5 < found.units.sum() / plain.sum() < 2


def test_without_sales_there_is_nothing_to_plan(spark, sf0001):
    none = jobs.clean_sales(spark, sf0001).where("false")
    assert planning.customer_segments(none).count() == 0
    assert planning.demand_forecast(none, dt.date(2023, 12, 4)).count() == 0


def test_equal_customers_share_one_segment(spark, sf0001):
    one = jobs.clean_sales(spark, sf0001).where("invoice_date IS NOT NULL").limit(1)
    assert [r.segment for r in planning.customer_segments(one.unionByName(one)).collect()] == [1]
