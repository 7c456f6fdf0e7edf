"""Tests for the command-line interface."""

import pytest

from barloom.cli import main
from barloom.jobs import get_all_jobs
from tests import by_hand
from tests.support import assert_same_rows, run_reference_query, stored


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_all_jobs())


@pytest.mark.usefixtures("spark")
def test_run_writes_job_result(odd_dir, tmp_path):
    path_args = ["--out", str(tmp_path / "out"), "--result", str(tmp_path / "result")]
    main(
        ["run", "stream_quote_stats", "--data", odd_dir, "--max-files", "1", *path_args]
    )
    assert_same_rows(
        stored(tmp_path / "result"), run_reference_query(odd_dir, "stream_quote_stats")
    )


@pytest.mark.usefixtures("spark")
def test_run_applies_measure_windows_capital_and_order_size(odd_dir, tmp_path):
    arguments = "--measure open --windows 20 5 --capital 5000 --order-size 7".split()
    path_args = ["--data", odd_dir, "--result", str(tmp_path / "r")]
    main(["run", "dual_ma_backtest", *path_args, *arguments])
    values = run_reference_query(odd_dir, "measure_values").query(
        "symbol == 'LEAD' and measure == 'open'"
    )
    price = values.set_index("ts").value
    ledger = by_hand.ledger(
        price, by_hand.signals("dmac", price, 20, 5).signal, 5000, 7
    )
    actual = stored(tmp_path / "r").set_index("symbol").loc["LEAD"]
    assert actual.to_dict() == pytest.approx(by_hand.compute_account_metrics(ledger))


@pytest.mark.usefixtures("spark")
def test_study_prints_summary(odd_dir, tmp_path, capsys):
    table_args = [
        "--bars",
        f"{odd_dir}/bars.parquet",
        "--pairs",
        f"{odd_dir}/pairs.parquet",
    ]
    arguments = (
        "--symbols GAPPY --end 2018-12-31 --windows 5 2 --epochs 2 --optimiser rmsprop"
    )
    main(["study", *table_args, "--out", str(tmp_path), *arguments.split()])
    assert "GAPPY" in capsys.readouterr().out
    assert len(stored(tmp_path / "loss_history")) == 2


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("run date_bounds --data d --out o", "keeps no tables"),
        ("run date_bounds --data d --max-files 1", "not a streaming job"),
        ("run ma_crossover --data d --capital 5", "does not take --capital"),
        ("study --bars b --pairs p --windows 0 1", "at least 1 row"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
