import csv
from types import SimpleNamespace

import pytest

from loadloom import cli
from loadloom.operators.forecast_errors import FORECAST_METRICS
from loadloom.plans import inputs, training
from loadloom.session import get_shared_dir
from tests import planted
from tests.support import read_report, write_rows, write_tables


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


def test_label_train_and_score_from_raw_export(spark, tmp_path):
    with (tmp_path / "export.csv").open("w") as export_file:
        rows = [
            row[2:] for row in planted.as_meter_export(planted.make_home_readings(30))
        ]
        csv.writer(export_file, delimiter=";").writerows(
            [("id_pdl", "horodate", "valeur"), *rows]
        )
    loads = {
        key: planted.daily_sine_series(60 + 100 * key, seed=key) for key in range(4)
    }
    data_dir = write_tables(
        tmp_path / "data", load_series=planted.as_load_series(loads)
    )
    labelled_path = tmp_path / "labels" / "csv" / "labelled_customers"
    id_col_args = ("--id-col", "customer_id")

    assert (
        run(
            "label",
            tmp_path / "export.csv",
            "--separator",
            ";",
            "--output",
            tmp_path / "labels",
        )
        == 0
    )
    assert (
        run(
            "train",
            labelled_path,
            *id_col_args,
            "--label-col",
            "label",
            "--data",
            data_dir,
            "--output",
            tmp_path,
        )
        == 0
    )
    report = read_report(tmp_path, "training")
    assert report["n_trained"] == {"classification": 2, "forecasting": 3}
    assert report["classification"]["logistic"]["accuracy"] == 1.0
    linear, arima, seasonal = report["forecasting"].values()
    assert (linear["n_test"], arima["n_test"]) == (12 + 32 + 52 + 72, 32 + 52 + 72)
    assert seasonal["rmse"] < arima["rmse"]
    scores = (
        spark.read.parquet(str(tmp_path / "backtest_scores"))
        .where("status = 'ok'")
        .toPandas()
    )
    for name, medians in (
        scores.groupby("model_name")[list(FORECAST_METRICS)].median().iterrows()
    ):
        reported = [report["forecasting"][name][metric] for metric in FORECAST_METRICS]
        assert reported == pytest.approx(list(medians))

    model_path = report["classification"]["logistic"]["path"]
    assert (
        run(
            "score",
            labelled_path,
            *id_col_args,
            "--model",
            model_path,
            "--output",
            tmp_path,
        )
        == 0
    )
    predictions_df = spark.read.parquet(str(tmp_path / "verdicts")).select(
        "customer_id", "predicted_type"
    )
    assert dict(predictions_df.collect()) == {
        f"{customer:03}": planted.residence_type(customer) for customer in range(30)
    }


def test_training_reports_error_when_model_fit_fails(spark, tmp_path, workspace):
    loads = planted.as_load_series({0: planted.daily_sine_series(40, seed=0)})
    data_dir = str(write_tables(tmp_path, training_samples=[], load_series=loads))
    models = training.train_models(
        inputs.samples(spark, data_dir), inputs.load_series(spark, data_dir), workspace
    )
    for model in models.collect():
        assert (
            model.trained
            == (model.model_name == "linear")
            == (model.error is None)
            == (model.mae is not None)
        )
        assert model.n_test == (8 if model.trained else 0)


def test_load_and_forecast_handle_files_with_different_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "ID,Horodate,Valeur\n" + "7,2024-01-01,2\n" * 60
    )
    (tmp_path / "in" / "b.csv").write_text("kw,time\n1,2024-01-01\n")
    assert run("load", tmp_path / "in", "--output", tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / "readings")).count() == 61
    assert run("forecast", tmp_path / "in", "--steps", 3, "--output", tmp_path) == 0
    assert [
        row.forecast
        for row in spark.read.csv(
            str(tmp_path / "csv" / "forecasts"), header=True
        ).collect()
    ] == ["2.0"] * 3


def test_builtin_job_batch_and_streaming_row_counts_match(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    write_rows(
        data_dir / "meter_readings.parquet",
        "meter_readings",
        planted.make_home_readings(2),
    )
    assert run("run", "daily_energy", "--data", data_dir, "--output", tmp_path) == 0
    assert run("stream", "daily_energy", data_dir, "--output", tmp_path) == 0
    batch_df, stream_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("results/daily_energy", "daily_energy/changes-0")
    )
    assert batch_df.count() == stream_df.count() == 14


def test_run_validates_job_options_and_predict_reuses_model_store(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path / "data", meter_readings=planted.make_home_readings(2)
    )
    job_args = ("run", "forecast_linear", "--data", data_dir, "--output", tmp_path)
    assert run(*job_args, "--epochs", 3) == 1
    assert "its settings are ['horizon']" in caplog.text
    assert run(*job_args, "--horizon", 5) == 0
    assert (
        spark.read.parquet(str(tmp_path / "results" / "forecast_linear")).count()
        == 2 * 5
    )

    store_dir = tmp_path / "models" / "forecasters"
    output_dir = tmp_path / "later"
    assert (
        run(
            "predict",
            data_dir,
            "--store",
            store_dir,
            "--steps",
            70,
            "--output",
            output_dir,
        )
        == 0
    )
    assert spark.read.parquet(str(output_dir / "forecasts")).count() == 2 * 70


def test_assign_reproduces_segments_of_synthetic_profiles(spark, tmp_path):
    with (tmp_path / "export.csv").open("w") as export_file:
        rows = [
            row[2:]
            for row in planted.as_meter_export(planted.make_home_readings(9, n_days=1))
        ]
        csv.writer(export_file).writerows([("id_pdl", "horodate", "valeur"), *rows])
    autoencoder_args = ("--model", "autoencoder", "--homes", 14, "--epochs", 3)
    assert (
        run(
            "synthesize",
            tmp_path / "export.csv",
            *autoencoder_args,
            "--output",
            tmp_path,
        )
        == 0
    )
    assert read_report(tmp_path, "similarity")[0]["n_trial"] == 14 * 24

    assert (
        run("segment", tmp_path / "csv" / "synthetic_readings", "--output", tmp_path)
        == 0
    )
    model_path = tmp_path / "models" / "segmenter.json"
    assert (
        run(
            "assign",
            tmp_path / "csv" / "segments",
            "--model",
            model_path,
            "--output",
            tmp_path,
        )
        == 0
    )
    fitted_clusters, assigned_clusters = (
        dict(
            spark.read.parquet(str(tmp_path / name))
            .select("customer_id", "cluster")
            .collect()
        )
        for name in ("segments", "assignments")
    )
    assert len(fitted_clusters) == 14 and assigned_clusters == fitted_clusters


def test_invalid_input_returns_nonzero_exit_code(spark, tmp_path, caplog):
    (tmp_path / "export.csv").write_text("id_pdl,horodate\n1,2024-01-01\n")
    assert run("segment", tmp_path / "export.csv", "--output", tmp_path) == 1
    assert "valeur" in caplog.text


def test_list_prints_job_descriptions(capsys):
    assert run("list") == 0
    assert "forecast_arima: A day ahead for each home" in capsys.readouterr().out


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
