from panelcast.operators import rules
from tests.rows import rows_to_dict, make_fact_row


def test_counts_violations_for_every_panel_rule(frame):
    panel = [
        make_fact_row("A", "201901", 1),
        make_fact_row("A", "201901", 2),
        make_fact_row("A", "201902", 0, district=None),
        make_fact_row("B", "201901", 1, sale_quarter="2019Q2"),
        make_fact_row("B", "201912", 1, sale_month="201913"),
        make_fact_row("B", "201903", 1, market=None),
    ]
    violations = rules.count_rule_violations("panel_facts", frame("panel_facts", panel))
    assert rows_to_dict(violations, "rule", "n_breaches") == {
        "required columns are filled": 1,
        "period labels are valid and agree": 2,
        "measures are positive": 1,
        "the key is unique": 1,
        "a facility has one place": 1,
    }
