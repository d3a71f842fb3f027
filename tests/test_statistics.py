"""Test quantiles, densities, correlations and distinct counts against NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators import metrics
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.summaries import create_small_dataframe
from riskloom.plans import profiles
from tests.comparing import defined, get_reference_frame, collect_as_pandas


def to_repartitioned_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(7)


@pytest.mark.parametrize("sliced", [False, True])
def test_exact_quantiles_of_large_groups(spark, request, sliced):
    if sliced:
        request.getfixturevalue("cramped")
    rng = np.random.default_rng(1)
    groups = {
        "heavy tails": rng.standard_cauchy(30_002),
        "one hot value": np.where(
            rng.random(20_000) < 0.4, 0.0, rng.normal(size=20_000)
        ),
        "split at the median": np.repeat([-1e300, 1e300], 6_000),
        "barely large": np.arange(8_002.0),
        "single": np.array([4.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "value": x}) for name, x in groups.items()
    )
    probabilities = {
        "lowest": 0.0,
        "p05": 0.05,
        "half": 0.5,
        "close": 0.5004,
        "highest": 1.0,
    }
    actual = collect_as_pandas(
        exact_quantiles(to_repartitioned_df(spark, pdf), ["name"], probabilities),
        "name",
    )
    for name, values in groups.items():
        expected = np.quantile(values, list(probabilities.values()))
        np.testing.assert_allclose(
            actual.loc[name, list(probabilities)], expected, rtol=1e-12
        )


def test_correlations_handle_large_offsets_and_nulls(spark):
    rng = np.random.default_rng(2)
    base_pdf = pd.DataFrame(
        rng.integers(0, 100, (3_000, 3)).cumsum(axis=1), columns=list("xyz")
    )
    base_pdf = base_pdf.mask(rng.random(base_pdf.shape) < 0.2)
    base_pdf["flat_beside_x"] = np.where(base_pdf.x.isna(), base_pdf.index, 3.0)
    result_df = pairwise_correlations(
        to_repartitioned_df(spark, base_pdf + 1e9), list(base_pdf)
    )
    matrix = collect_as_pandas(
        result_df, ["column_a", "column_b"]
    ).correlation.unstack()
    np.testing.assert_allclose(
        matrix, base_pdf.corr().loc[matrix.index, matrix.index], atol=1e-8
    )


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_approximate_quartiles_are_within_rank_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = collect_as_pandas(
        profiles.approx_quartiles(spark, input_dir), ["feature", "class"]
    )
    groups = (
        defined(input_dir, "card_values")
        .to_pandas()
        .groupby(["feature", "class"])
        .number
    )
    assert list(actual.index) == list(groups.groups)
    for group, values in groups:
        row, count = actual.loc[group], len(values)
        assert (row.value_count, row.minimum, row.maximum) == (
            count,
            values.min(),
            values.max(),
        )
        for probability, value in {0.25: row.q1, 0.5: row.q2, 0.75: row.q3}.items():
            ranks = np.flatnonzero(np.sort(values) == value) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approximate_densities_are_close_to_exact_kde(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = collect_as_pandas(
        profiles.approx_density_curves(spark, input_dir),
        ["feature", "class", "point_no"],
    )
    values_pdf = (
        defined(input_dir, "card_values")
        .to_pandas()
        .query("feature not in ('time', 'amount')")
    )
    bounds = values_pdf.groupby("feature").number.agg(["min", "max"])
    groups = {
        g: x.to_numpy() for g, x in values_pdf.groupby(["feature", "class"]).number
    }
    nonconstant_groups = {
        group: values for group, values in groups.items() if np.ptp(values) > 0
    }
    assert len(actual) == 200 * len(nonconstant_groups)
    for group, values in nonconstant_groups.items():
        grid = np.linspace(*bounds.loc[group[0]], 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        exact = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        np.testing.assert_allclose(actual.loc[group].grid_value, grid, atol=1e-9)
        np.testing.assert_allclose(
            actual.loc[group].density, exact, rtol=0.003, atol=1e-300
        )


@pytest.mark.parametrize("tables", ["large", "awkward", "empty"])
def test_approximate_distinct_counts_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = profiles.approx_distinct_counts(spark, input_dir).collect()
    features_pdf = get_reference_frame(input_dir, "engineer_features")
    features_pdf["ip_address"] = get_reference_frame(input_dir, "purchases").ip_address
    classes = {"all": [0, 1], "fraud": [1], "legit": [0]}
    assert len({row[:2] for row in actual}) == 12
    for segment, column, estimate in actual:
        exact = features_pdf[features_pdf["class"].isin(classes[segment])][
            column
        ].nunique()
        assert estimate == pytest.approx(exact, rel=0.05)


def test_precision_recall_metrics_match_worked_example(spark):
    rows = [(0.8, 0, 1), (0.6, 1, 1), (0.6, 1, 1), (0.3, 0, 0), (0.3, 1, 0)]
    scored_df = create_small_dataframe(
        spark, rows, "score double, class int, prediction int"
    )
    actual = metrics.evaluate(scored_df).first()
    assert (actual.tp, actual.fp, actual.fn, actual.tn) == (2, 1, 1, 1)
    assert actual.pr_auc == pytest.approx(
        2 / 3 * (0 + 2 / 3) / 2 + 1 / 3 * (2 / 3 + 3 / 5) / 2
    )
    assert actual.average_precision == pytest.approx(2 / 3 * 2 / 3 + 1 / 3 * 3 / 5)
