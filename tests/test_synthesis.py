from dataclasses import asdict
from datetime import datetime

import numpy as np
import pytest

from loadloom.errors import NotEnoughDataError
from loadloom.models.autoencoder import ElboLoss
from loadloom.models.layers import Dense
from loadloom.models.store import load_model
from loadloom.operators import cleaning, power, synthesis
from loadloom.plans import segmentation
from loadloom.plans import synthesis as jobs
from loadloom.sources.csv_files import read_export
from tests import brute_force, planted
from tests.support import (
    assert_same_rows,
    read_csv_headers,
    read_report,
    to_pandas,
    write_tables,
)

HOURS = np.arange(24)


def to_daily_profiles(readings_df) -> np.ndarray:
    rows = to_pandas(readings_df).sort_values(["customer_id", "read_at"])
    assert list(rows.read_at[:24]) == [datetime(2024, 1, 1, hour) for hour in HOURS]
    return rows.power_kw.to_numpy().reshape(-1, 24)


def simulate(shape: synthesis.DayShape, n_days: int = 100_000) -> np.ndarray:
    def gaussian_peak(intensity, centre, width):
        return intensity * np.exp(-((HOURS - centre) ** 2) / (2 * (width / 2.355) ** 2))

    rng = np.random.default_rng(0)
    night_factor = np.where(
        (HOURS >= 22) | (HOURS < 6), rng.uniform(0.3, 0.4, (n_days, 24)), 1
    )
    peaks = gaussian_peak(shape.morning_intensity, 7.5, shape.morning_width)
    peaks += gaussian_peak(shape.evening_intensity, 19.5, shape.evening_width)
    base_load = rng.normal(shape.base_mean, shape.base_std, (n_days, 1))
    return np.maximum(
        base_load * night_factor + peaks + rng.normal(0, shape.noise_std, (n_days, 24)),
        0,
    )


def test_preset_profiles_match_reference_distribution(spark, tmp_path):
    residences = [
        (customer, ("RS", "RP", "rs", None)[customer % 4]) for customer in range(8000)
    ]
    readings_df = jobs.synthesize_from_presets(
        spark,
        str(write_tables(tmp_path, known_residences=residences)),
        output_dir=str(tmp_path),
    )
    for residence_type, shape in synthesis.PRESETS.items():
        synthetic = to_daily_profiles(
            readings_df.where(readings_df.residence_type == residence_type)
        )
        expected = simulate(shape)
        assert len(synthetic) == 2000
        assert (
            abs(synthetic.mean(axis=0) - expected.mean(axis=0))
            < 4 * expected.std(axis=0) / 2000**0.5
        ).all()
        np.testing.assert_allclose(np.cov(synthetic.T), np.cov(expected.T), atol=0.003)
    assert readings_df.count() == 4000 * 24
    assert read_csv_headers(tmp_path, "synthetic_readings") == {
        "customer_id,read_at,residence_type,power_kw"
    }
    assert len(read_report(tmp_path, "hourly_curves")) == 48


def test_sampling_depends_on_seed_not_partitioning(spark):
    homes_df = synthesis.generate_homes(spark, 50, secondary_share=0.5)
    readings_df = synthesis.generate_preset_days(homes_df)
    assert_same_rows(
        readings_df,
        synthesis.generate_preset_days(homes_df.repartition(3)),
        tolerance=0,
    )
    assert (
        to_daily_profiles(readings_df)
        == to_daily_profiles(synthesis.generate_preset_days(homes_df, seed=1))
    ).mean() < 0.05


def test_mixed_fleet_has_new_ids_and_declared_type_distribution(spark, tmp_path):
    residences = [
        (customer, planted.residence_type(customer)) for customer in range(9000, 12_000)
    ]
    homes = to_pandas(
        jobs.synthesize_mixed_fleet(
            spark, str(write_tables(tmp_path, known_residences=residences))
        )
    )
    assert set(homes.customer_id) == set(range(1, 3001))
    assert (homes.residence_type == "RS").mean() == pytest.approx(1 / 3, abs=0.03)


def test_calibrated_profiles_match_real_moments_and_can_be_segmented(
    spark, tmp_path, workspace
):
    readings = planted.make_home_readings(12)
    powers = np.array([power for _, _, _, power, _ in readings[:-3]]) + 2
    lines = planted.as_meter_export(
        [(*row[:3], row[3] + 2, row[4]) for row in readings]
    )
    data_dir = str(write_tables(tmp_path, meter_export=lines))
    profiles = to_daily_profiles(
        jobs.synthesize_calibrated(spark, data_dir, output_dir=data_dir)
    )
    assert len(profiles) == 12
    np.testing.assert_allclose(profiles.mean(axis=1), powers.mean())
    np.testing.assert_allclose(profiles.std(axis=1), powers.std(), rtol=1e-5)
    assert read_report(tmp_path, "similarity")[0]["mean_diff"] < 1e-9
    assert [
        len(read_report(tmp_path, name))
        for name in ("summary", "hourly_curves", "histograms")
    ] == [2, 48, 100]
    export_df = read_export(spark, str(tmp_path / "csv" / "synthetic_readings"))
    assert segmentation.segment_export(export_df, workspace).count() == 12


def test_calibration_uses_default_moments_without_learned_profile(spark):
    calibration = {
        **asdict(synthesis.PRESETS["RP"]),
        "learned": False,
        "mean_power": None,
        "std_power": None,
    }
    profiles = to_daily_profiles(
        synthesis.generate_calibrated_days(
            synthesis.generate_homes(spark, 3), calibration
        )
    )
    np.testing.assert_allclose(
        [profiles.mean(axis=1), profiles.std(axis=1)], [[1.0] * 3, [0.3] * 3], rtol=1e-5
    )


@pytest.mark.parametrize("softplus_output", [False, True])
def test_vae_gradient_matches_numerical_gradient(softplus_output):
    rng = np.random.default_rng(0)
    objective = ElboLoss(Dense([5, 6, 6, 4]), Dense([2, 6, 6, 5]), softplus_output)
    weights = objective.initial_weights(rng)
    batch = rng.normal(size=(7, 5))

    def evaluate(weights):
        return objective.loss_and_gradient(weights, batch, np.random.default_rng(1))

    expected = brute_force.numerical_gradient(
        lambda weights: evaluate(weights)[0], weights
    )
    np.testing.assert_allclose(evaluate(weights)[1], expected, atol=1e-8)


def test_vae_generates_distinct_profiles_similar_to_training_data(spark, tmp_path):
    real = simulate(synthesis.PRESETS["RP"], 1200) * np.random.default_rng(1).uniform(
        0.2, 2, (1200, 1)
    )
    data_dir = str(
        write_tables(
            tmp_path, meter_readings=planted.as_meter_readings(dict(enumerate(real)))
        )
    )
    result = jobs.synthesize_vae(spark, data_dir, output_dir=data_dir)
    synthetic = to_daily_profiles(result)
    assert len(np.unique(synthetic, axis=0)) > 0.99 * 1200
    assert (
        abs(synthetic.mean(axis=0) - real.mean(axis=0)) < 0.25 * real.std(axis=0)
    ).all()
    np.testing.assert_allclose(synthetic.std(axis=0) / real.std(axis=0), 0.8, atol=0.4)
    assert read_report(tmp_path, "similarity")[0]["n_trial"] == real.size
    generator = load_model(spark, str(tmp_path / "models" / "day_generator.json"))
    assert_same_rows(generator.generate(synthesis.generate_homes(spark, 1200)), result)


def test_vae_requires_usable_profile(spark, tmp_path):
    data_dir = str(
        write_tables(
            tmp_path, meter_readings=planted.as_meter_readings({0: np.ones(11)})
        )
    )
    with pytest.raises(
        NotEnoughDataError, match="no customer has a usable day profile"
    ):
        jobs.synthesize_vae(spark, data_dir)


def test_vae_profiles_match_statistics_of_realistic_export(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    synthetic = to_daily_profiles(
        jobs.synthesize_vae_from_export(spark, data_dir, output_dir=str(tmp_path))
    )
    readings_df = cleaning.get_valid_readings(
        spark.read.parquet(str(tmp_path / "lines"))
    )
    real = np.stack(to_pandas(power.compute_day_profiles(readings_df)).power_kw)

    def mean_correlation(profiles):
        return np.corrcoef(profiles.T)[~np.eye(24, dtype=bool)].mean()

    assert len(synthetic) == 500
    assert (
        abs(synthetic.mean(axis=0) - real.mean(axis=0)) < 0.3 * real.std(axis=0)
    ).all()
    np.testing.assert_allclose(synthetic.std(axis=0) / real.std(axis=0), 0.8, atol=0.5)
    assert mean_correlation(synthetic) >= mean_correlation(real) / 2
    nonzero_profiles = synthetic[synthetic.any(axis=1)]
    assert len(np.unique(nonzero_profiles, axis=0)) == len(nonzero_profiles) > 475
    assert read_csv_headers(tmp_path, "real_readings") and read_report(
        tmp_path, "histograms"
    )
