"""Plans that must not repeat work or break earlier results."""

import pytest
from peakwatch.plans import evaluation, forecasting, landing, staging
from peakwatch.plans.layers import Layers

from .conftest import data_root


def test_results_stay_readable_after_another_folder_is_built(spark):
    first = staging.valid_series(spark, str(data_root() / "sf0.001"))
    before = first.count()
    staging.valid_series(spark, str(data_root() / "odd"))
    assert first.count() == before


def test_station_files_are_parsed_once(spark):
    lines = landing.land_station_files(spark, str(data_root() / "sf0.001"))
    assert "station_files" not in lines._jdf.queryExecution().toString() and lines.count() > 0


@pytest.mark.parametrize("query", [evaluation.seasonal_naive, evaluation.error_regimes, staging.patch_quarantined_hours])
def test_versions_are_picked_once(spark, query):
    """The rows come from stored tables, not from the landed rows once more."""
    rows = query(spark, str(data_root() / "sf0.001"))
    assert "grid_landed" not in rows._jdf.queryExecution().toString() and rows.count() > 0


def test_hours_of_the_load_model_leave_names_and_units_behind(spark):
    plan = Layers(spark, str(data_root() / "sf0.001")).hourly._jdf.queryExecution().executedPlan().toString()
    assert "raw_row" in plan and "respondent_name" not in plan and "value_units" not in plan


def test_the_load_model_stages_its_hours_once(spark, monkeypatch):
    seen, fit = [], forecasting.additive.fit
    monkeypatch.setattr(forecasting.additive, "fit", lambda rows, *args: seen.append(rows) or fit(rows, *args))
    forecasting.additive_load_model(spark, str(data_root() / "sf0.001"))
    assert "grid_landed" not in seen[0]._jdf.queryExecution().toString()
