"""Tests for exact medians and unit count repair, on synthetic rows."""

import numpy as np

from panelcast import Study
from panelcast.operators import imputation
from panelcast.operators.quantiles import compute_group_medians
from panelcast.plans.projection.jobs import build_panel_stage
from panelcast.plans.stages import StagedPipeline
from panelcast.sources.inputs import InputTables
from panelcast.sources.tables import OutputTables
from tests.rough_tables import write_tables
from tests.rows import rows_to_dict, make_fact_row


def test_medians_are_exact_for_skewed_tied_and_single_row_groups(frame):
    rng = np.random.default_rng(1)
    groups = {
        "hot": 12.3 + 1e-12 * rng.normal(size=20_000),
        "wide": rng.lognormal(sigma=3, size=501) * rng.choice([-1, 1], 501),
        "two values": np.repeat([1.0, 9.0], 300),
        None: np.array([4.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("wide", None), ("wide", np.inf), ("blank", None)]
    medians = compute_group_medians(
        frame("name string, x double", rows), ["name"], "x", splits=32
    )
    assert rows_to_dict(medians, "name", "median") == {
        n: np.median(x) for n, x in groups.items()
    }


def test_panel_stage_repairs_units_when_enabled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(imputation, "completed_panel", lambda panel, _: panel)
    panel = [
        make_fact_row(name, "201901", 10, units=units)
        for name, units in zip("ABC", (1.0, 1.0, 10.0))
    ]
    inputs = InputTables(spark, write_tables(tmp_path, panel_facts=panel))
    repaired = build_panel_stage(
        StagedPipeline(inputs, OutputTables(spark), Study(repair_units=True))
    )
    assert rows_to_dict(repaired, "facility", "units") == dict.fromkeys("ABC", 1)
