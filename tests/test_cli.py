import json

import pytest

from panelcast import Months, Study, cli
from panelcast.sources.tables import CsvTable
from tests.rough_tables import write_table
from tests.rows import make_fact_row


def test_job_uses_settings_from_study_file(spark, tmp_path):
    write_table(tmp_path, "panel_facts", [make_fact_row("F", "202102", 1)])
    months = ["202101", "202102"]
    (tmp_path / "study.json").write_text(
        json.dumps({"history": months, "reporting": months})
    )
    command = f"""
        panel_reporting_gaps --data-dir {tmp_path} --study {tmp_path}/study.json
        --result {tmp_path}/gaps --csv
    """
    cli.run(spark, **vars(cli.build_parser().parse_args(command.split())))
    gaps = CsvTable(spark, tmp_path / "gaps").read().collect()
    assert gaps == [("F", "P", "202101", "202101", 1, "late_start")]


def test_study_settings_are_parsed_and_validated():
    study = Study.from_settings({"pause": ["202001", "202003"], "report_cities": ["C"]})
    assert study == Study(pause=Months("202001", "202003"), report_cities=("C",))
    with pytest.raises(ValueError, match="unknown study settings: donors"):
        Study.from_settings({"donors": 5})
    with pytest.raises(ValueError, match="unknown study settings: recodes"):
        Study.from_settings({"codes": {"recodes": []}})
    with pytest.raises(ValueError, match="weight_scheme"):
        Study.from_settings({"weight_scheme": "equal"})
    with pytest.raises(ValueError, match="within the history"):
        Study.from_settings({"reporting": ["201801", "202012"]})
