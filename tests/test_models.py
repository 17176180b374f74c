"""Test the ML models against simple baselines on held-out data, and on small edge-case inputs."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderhouse.models import queries
from orderhouse.models.cancellation import backtest_cancellations, cancellation_label
from orderhouse.models.demand import backtest_demand, daily_units
from orderhouse.models.segments import segment_customers
from orderhouse.plain_sql import plain_sql
from orderhouse.sources.snapshot import CUTOFF_DATE, read_table
from tests.awkward_snapshot import generate_edge_case_tables, write_snapshot
from tests.comparison import assert_same_result, open_snapshot


@pytest.fixture(params=["sf0.01", "sf0.1"])
def facts(request, spark, data_root):
    return read_table(spark, f"{data_root}/{request.param}", "fact_orders")


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_segments_are_compact_and_match_nearest_centroid(facts):
    customers = segment_customers(facts).toPandas()
    features = np.log1p(
        customers[["recency_days", "order_count", "total_amount"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.4 * (features.values**2).sum()
    )


def test_cancellation_model_beats_product_quantity_baseline(facts):
    train_df = facts.where(F.col("order_date") <= CUTOFF_DATE)
    (overall_rate,) = train_df.agg(F.avg(cancellation_label())).first()
    rates = train_df.groupBy("product_id", "quantity").agg(
        F.avg(cancellation_label()).alias("rate")
    )
    held_out = (
        backtest_cancellations(facts, CUTOFF_DATE)
        .where("label IS NOT NULL")
        .join(facts, "order_id")
        .join(rates, ["product_id", "quantity"], "left")
        .fillna(overall_rate, ["rate"])
        .toPandas()
    )
    predictions = held_out.cancel_probability
    baseline = held_out.rate
    labels = held_out.label
    assert area_under_curve(predictions, labels) > area_under_curve(baseline, labels)
    assert ((predictions - labels) ** 2).mean() < ((baseline - labels) ** 2).mean()


@pytest.mark.parametrize("last_day", [date(2023, 9, 30), date(2023, 5, 31)])
def test_forecast_beats_trailing_four_week_mean(facts, last_day):
    age_days = F.datediff(F.lit(last_day), "order_date")
    recent_units = daily_units(facts.where(age_days.between(28, 55)))
    baseline_df = recent_units.groupBy("product_id").agg(
        (F.sum("units") / 28).alias("mean_units")
    )
    forecasts = (
        backtest_demand(facts.where(age_days >= 0))
        .join(baseline_df, "product_id", "left")
        .toPandas()
    )

    baseline_error = (
        (forecasts.mean_units.fillna(0) - forecasts.actual_units).abs().sum()
    )
    assert (
        forecasts.forecast_units - forecasts.actual_units
    ).abs().sum() < baseline_error
    assert len(forecasts) == 28 * forecasts.product_id.nunique()


@pytest.mark.parametrize(
    ("query", "learned", "bounds", "sql"),
    [
        (queries.customer_segments, "segment", (0, 4), "customer_activity"),
        (
            queries.cancellation_risk,
            "cancel_probability",
            (0, 1),
            "later_cancellation_labels",
        ),
        (
            queries.product_demand_forecast,
            "forecast_units",
            (0, 1e12),
            "latest_daily_units",
        ),
    ],
)
def test_non_prediction_columns_match_reference_sql(
    spark, tmp_path, query, learned, bounds, sql
):
    data_dir = write_snapshot(tmp_path, generate_edge_case_tables(seed=3))
    result = query(spark, data_dir).where(F.col(learned).between(*bounds))
    assert_same_result(result.drop(learned), open_snapshot(data_dir), plain_sql(sql))
