"""Check a released model's thresholds, calibration and audits against plain Python and their output tables."""

import math
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.features import AT_APPLICATION, LABEL, PROTECTED_FEATURES
from riskloom.ml.bundles import APPLICATION_BUNDLE, BundleError, training_marks
from riskloom.plans import monitoring, policy, policy_sql, views_sql
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    VALID_ROW_TEMPLATES,
    assert_same_rows,
    write_tables,
    loans,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_book import make_small_bundle
from tests.test_scoring import BruteForceModel


def _query_pandas(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def _write_minimal_tables(data_dir, *loan_rows):
    borrower_tables = {
        "cities": [{}],
        "customers": [{}],
        "credit_bureau": [{}],
        "application_forms": [{"form_id": 1}],
    }
    tables = (
        dict.fromkeys(VALID_ROW_TEMPLATES, [])
        | borrower_tables
        | make_small_bundle(APPLICATION_BUNDLE, AT_APPLICATION)
    )
    return write_tables(
        data_dir,
        **tables
        | {"loans": loans(*loan_rows), "daily_applications": [{"arrival_id": 1}]}
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("fixture", ["small_book", "odd_book"])
def test_expected_losses_match_isotonic_regression(spark, request, fixture, tmp_path):
    data_dir = request.getfixturevalue(fixture)
    scored_pdf = _query_pandas(data_dir, policy_sql.SCORED_LOANS)
    labelled_pdf = scored_pdf[
        scored_pdf[LABEL].isin([0, 1]) & (scored_pdf.data_source == "historical")
    ]
    totals_by_score = labelled_pdf.groupby("score")[LABEL].agg(["sum", "count"])
    cum_defaults, cum_counts = (
        np.append(0, totals_by_score[column].cumsum()) for column in totals_by_score
    )
    # Isotonic max-min formula: over intervals containing the score, take the max over starts of the min mean over ends.
    fitted_probs = [
        (
            (cum_defaults[i:] - cum_defaults[:i, None])
            / (cum_counts[i:] - cum_counts[:i, None])
        )
        .min(axis=1)
        .max()
        for i in range(1, len(cum_counts))
    ]
    pending_pdf = scored_pdf[scored_pdf[LABEL].isna()]
    default_prob = np.interp(pending_pdf.score, totals_by_score.index, fitted_probs)
    expected = zip(
        pending_pdf.loan_id,
        pending_pdf.score,
        default_prob,
        default_prob * pending_pdf.amount,
        (1 - default_prob) * pending_pdf.interest,
    )
    assert_same_rows(
        policy.pending_expected_loss(spark, data_dir, str(tmp_path)).collect(), expected
    )
    knots = collect_sorted_rows(Warehouse(spark, tmp_path).read("score_calibration"))
    assert np.interp(totals_by_score.index, *zip(*knots)) == pytest.approx(
        fitted_probs, abs=1e-9
    )


def test_threshold_is_unchanged_and_expected_loss_is_null_without_labels(
    spark, tmp_path
):
    data_dir = _write_minimal_tables(
        tmp_path, {LABEL: None, "data_source": "synthetic_daily"}
    )
    assert collect_sorted_rows(
        policy.roll_out_threshold(spark, data_dir), "threshold"
    ) == [(0.53,), (0.53,)]
    assert policy.pending_expected_loss(spark, data_dir).first()[2:] == (
        None,
        None,
        None,
    )
    assert monitoring.application_drift(spark, data_dir).collect() == []


@pytest.mark.parametrize("fixture", ["small_book", "odd_book"])
def test_fair_lending_audit_matches_brute_force(
    spark, request, fixture, odd_book, tmp_path
):
    for table_path in Path(odd_book).iterdir():
        source_dir = (
            odd_book
            if table_path.name.startswith("model_")
            else request.getfixturevalue(fixture)
        )
        Path(tmp_path, table_path.name).symlink_to(Path(source_dir, table_path.name))
    model = BruteForceModel(tmp_path)
    loans_pdf = _query_pandas(tmp_path, views_sql.LABELLED_ROWS)
    records = loans_pdf.to_dict("records")
    loans_pdf["approved"] = [
        model.margin(row, range(len(model.inputs))) < math.log(0.53 / 0.47)
        for row in records
    ]
    contributions = pd.DataFrame(map(model.contributions, records)).T
    contributions = (
        contributions.groupby(
            [model_input["feature"] for model_input in model.inputs], sort=False
        )
        .sum()
        .T
    )
    expected = []
    for attribute in PROTECTED_FEATURES:
        group_sizes = loans_pdf[attribute].value_counts()
        reference_mask = loans_pdf[attribute] == min(
            group_sizes.index,
            key=lambda value: (-group_sizes[value], value),
            default=None,
        )
        for value in set(loans_pdf[attribute]):
            group_mask = loans_pdf[attribute].isin([value])
            group_pdf = loans_pdf[group_mask]
            gaps = (
                contributions[group_mask].mean() - contributions[reference_mask].mean()
            )
            rates = (
                group_pdf[LABEL].mean(),
                group_pdf.approved.mean(),
                1 - group_pdf.approved[group_pdf[LABEL] == 0].mean(),
            )
            is_reference = group_mask.equals(reference_mask)
            impact_ratio = (
                group_pdf.approved.mean() / loans_pdf.approved[reference_mask].mean()
            )
            max_gap_feature = (
                gaps.abs().idxmax()
                if reference_mask.any() and not is_reference
                else None
            )
            metrics = (
                len(group_pdf),
                group_pdf.client_id.nunique(),
                *rates,
                is_reference,
                impact_ratio,
                max_gap_feature,
                gaps.get(max_gap_feature),
            )
            expected.append(
                (
                    attribute,
                    value,
                    *(None if pd.isna(metric) else metric for metric in metrics),
                )
            )
    assert_same_rows(
        monitoring.fair_lending_audit(spark, str(tmp_path)).collect(), expected
    )


def test_fair_lending_audit_rejects_bundle_with_gender_feature(spark, tmp_path):
    bundle = make_small_bundle(APPLICATION_BUNDLE, AT_APPLICATION)
    bundle["model_bundles"][0]["feature_names"] = [
        *bundle["model_bundles"][0]["feature_names"],
        "gender",
    ]
    with pytest.raises(BundleError, match="features of bundle"):
        monitoring.fair_lending_audit(spark, write_tables(tmp_path, **bundle))
