"""Tests for model quality against baselines on held-out rows, and for label leakage."""

from operator import eq
from statistics import fmean

import pytest

from fleetdeed.plans import predictions
from tests.support import write_data_folder, connect_duckdb, collect_rows, sql_rows

# For each job: a query over its `returned` rows that selects the label (`truth`) and the `model`
# and `baseline` predictions; a per-row metric; and an acceptance check on the two mean scores.
QUALITY_CHECKS = {
    "predict_product_family": (
        """
        WITH labelled AS (SELECT *, product_family_code AS family FROM assets WHERE family <> '')
        SELECT family AS truth, predicted_family_code AS model, coalesce(
            (SELECT family FROM labelled o WHERE o.model = a.model AND o <> a
             GROUP BY ALL ORDER BY count(*) DESC, family LIMIT 1),
            (SELECT mode(family) FROM labelled)) AS baseline
        FROM labelled a JOIN returned USING (make_code, serial_number)""",
        eq,
        lambda model, baseline: model > max(baseline, 0.9),
    ),
    "estimate_model_year": (
        """
        SELECT model_year::INT AS truth, estimated_year AS model, median(truth) OVER () AS baseline
        FROM assets JOIN returned USING (make_code, serial_number)
        WHERE model_year SIMILAR TO '[0-9]{4}' AND model_year <> '0000'""",
        lambda prediction, label: abs(prediction - label),
        lambda model, baseline: model < 0.4 * baseline,
    ),
    "subscription_propensity": (
        """
        SELECT r.has_subscription::INT AS truth, score AS model,
               avg(truth) OVER (PARTITION BY ownership_type) AS baseline
        FROM ownership_records r JOIN returned USING (make_code, serial_number, dealer_code, dcn)
        WHERE truth IS NOT NULL""",
        lambda prediction, label: (prediction - label) ** 2,
        lambda model, baseline: model < 0.9 * baseline,
    ),
    "predict_make": (
        """
        SELECT truth, predicted_make AS model, coalesce(
            (SELECT make_code FROM assets a
             WHERE lower(a.serial_number[:2]) = lower(r.serial_number[:2])
             GROUP BY ALL ORDER BY count(*) DESC, make_code LIMIT 1),
            (SELECT mode(make_code) FROM assets)) AS baseline
        FROM returned r
        JOIN (SELECT DISTINCT entry_id, trim(make_code, ' ') AS truth FROM dealer_ledger)
            USING (entry_id)
        WHERE truth IN (SELECT make_code FROM assets)""",
        eq,
        lambda model, baseline: model > max(baseline - 0.02, 0.7),
    ),
    "predict_transfer_approval": (
        """
        WITH decided AS (
            SELECT *, (request_state = 'APPROVED')::INT AS truth FROM transfer_requests
            WHERE request_state IN ('APPROVED', 'REJECTED'))
        SELECT truth, score AS model,
            (SELECT (count(*) FILTER (o.truth = 1) + 1) / (count(*) + 2) FROM decided o
             WHERE o.from_dealer_code IS NOT DISTINCT FROM d.from_dealer_code
               AND o.opened_at < '2024-07-01 00:00:00+00' AND o.closed_at < '2024-07-01 00:00:00+00'
            ) AS baseline
        FROM decided d JOIN returned USING (transfer_id)""",
        lambda prediction, label: (prediction - label) ** 2,
        lambda model, baseline: model < baseline,
    ),
}


@pytest.mark.parametrize("name", QUALITY_CHECKS)
def test_predictions_meet_quality_threshold_against_baseline(
    spark, sample_dir, tmp_path, name
):
    result_table = getattr(predictions, name)(
        spark, sample_dir, str(tmp_path)
    ).toArrow()
    assert result_table.columns[-1].null_count == 0

    query, metric, meets_threshold = QUALITY_CHECKS[name]
    rows = (
        connect_duckdb(sample_dir)
        .register("returned", result_table)
        .sql(query)
        .fetchall()
    )
    model_score, baseline_score = (
        fmean(metric(row[col_index], row[0]) for row in rows) for col_index in (1, 2)
    )
    assert len(rows) >= 100 and meets_threshold(model_score, baseline_score), (
        model_score,
        baseline_score,
    )

    (report,) = spark.read.parquet(str(tmp_path / "Quality")).collect()
    assert (report.measured_rows, report.model) == (
        len(rows),
        pytest.approx(model_score),
    )
    assert report.baseline == pytest.approx(baseline_score, rel=0.01)


@pytest.mark.parametrize(
    "name, table, label, other",
    [
        ("predict_product_family", "assets", "product_family_code", "AAAA"),
        ("estimate_model_year", "assets", "model_year", "9999"),
        ("subscription_propensity", "ownership_records", "has_subscription", None),
        ("predict_transfer_approval", "transfer_requests", "request_state", "REJECTED"),
    ],
)
def test_row_label_does_not_leak_into_its_prediction(
    spark, messy_dir, tmp_path, name, table, label, other
):
    inputs = {
        source: sql_rows(messy_dir, f"FROM {source}") for source in ("assets", table)
    }
    before = collect_rows(getattr(predictions, name)(spark, messy_dir))
    key_columns = [
        column for column in before[0] if column in inputs[table][0] and column != label
    ]

    def get_predictions(results: list[dict], row: dict) -> list:
        return [
            [*result.values()][-1]
            for result in results
            if all(result[k] == row[k] for k in key_columns)
        ]

    candidates = sql_rows(messy_dir, f"FROM {table} WHERE {label} IS NOT NULL")
    target_row = next(
        row
        for row in candidates
        if row[label] != other and get_predictions(before, row)
    )
    inputs[table] = [
        row | {label: other} if row == target_row else row for row in inputs[table]
    ]
    after = collect_rows(
        getattr(predictions, name)(spark, write_data_folder(tmp_path, **inputs))
    )
    assert get_predictions(after, target_row) == get_predictions(before, target_row)


def test_predictions_fall_back_to_single_label_or_null_without_labels(spark, tmp_path):
    unlabelled = {"make_code": "AA1", "serial_number": ""}
    labelled = {"make_code": "BB2", "serial_number": "7", "model_year": "2006"}
    data_dir = write_data_folder(
        tmp_path, assets=[unlabelled, labelled | {"product_family_code": ""}]
    )
    years = collect_rows(predictions.estimate_model_year(spark, data_dir))
    assert [row["estimated_year"] for row in years] == [2006, 2006]
    families = collect_rows(predictions.predict_product_family(spark, data_dir))
    assert [row["predicted_family_code"] for row in families] == [None, None]


def test_scores_records_without_subscription_labels_or_assets(spark, tmp_path):
    record = dict.fromkeys(
        ("make_code", "serial_number", "dealer_code", "dcn", "ccid"), "1"
    )
    record |= {"ownership_type": "OWNED", "status": "ACTIVE"}
    data_dir = write_data_folder(tmp_path, ownership_records=[record])
    (row,) = collect_rows(predictions.subscription_propensity(spark, data_dir))
    assert row["score"] == 0.5
