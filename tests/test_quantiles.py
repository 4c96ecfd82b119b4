import numpy as np
import pytest

from panelcast.operators.quantiles import compute_exact_quantiles

PROBABILITIES = [0.0, 0.25, 0.75, 0.9, 1.0]
RNG = np.random.default_rng(7)
SAMPLES = {
    "one value": np.array([2.0]),
    "few values": np.array([1.0, 2.0, 3.0, 10.0]),
    "both signs": RNG.normal(size=3_000),
    "a third alike": np.where(
        RNG.random(3_000) < 1 / 3, 1.0, RNG.lognormal(size=3_000)
    ),
    "all in one bucket": 1 + RNG.random(3_000) * 1e-9,
    "neighbouring doubles": 1 + RNG.integers(4, size=3_000) * np.finfo(float).eps,
}


@pytest.mark.parametrize("splits", [8, 1_024])
def test_quantiles_match_numpy(frame, splits):
    rows = [
        (name, value) for name, sample in SAMPLES.items() for value in [*sample, None]
    ]
    df = frame("name string, value double", rows)
    actual = compute_exact_quantiles(
        df, "value", PROBABILITIES, by="name", splits=splits
    )
    assert actual.keys() == SAMPLES.keys()
    for name, sample in SAMPLES.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(sample, PROBABILITIES), rtol=1e-14
        )


def test_weights_are_treated_as_row_frequencies(frame):
    values = RNG.lognormal(size=200)
    weights = RNG.integers(0, 50, size=200)
    df = frame("value double, weight bigint", zip(values, weights))
    actual = compute_exact_quantiles(df, "value", PROBABILITIES, weight="weight")
    assert actual[None] == pytest.approx(
        np.quantile(np.repeat(values, weights), PROBABILITIES)
    )


def test_all_null_input_returns_no_quantiles(frame):
    assert (
        compute_exact_quantiles(frame("value double", [(None,)]), "value", [0.5]) == {}
    )
