"""End-to-end CLI tests, from input files on disk to stored results. All file contents are synthetic."""

from datetime import date
from math import log

import pytest

from tests.support import assert_rows_equal, create_df, midnight_bar_time
from tickloom.catalog import all_queries
from tickloom.cli import main


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        assert main([*map(str, args), "--output", str(tmp_path / "result")], spark) == 0
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox" / "base").mkdir(parents=True)
    return tmp_path / "inbox"


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_run(run, data_root):
    assert (
        run("run", "curve_validate", data_root / "sf0.001").filter("usable").count() > 0
    )


def test_price_features_span_csv_files_with_different_schemas(run, inbox, tmp_path):
    first_csv = f"Date,Close,Volume,Ticker,Country\n{midnight_bar_time('2010-01-04')},1,10,A,peru\n"
    (inbox / "1.csv").write_text(first_csv, encoding="utf-8-sig")
    (inbox / "2.csv").write_text(
        f'Ticker,Note,Country,Volume,Close,Date\nA,"x,y",peru,30,2,{midnight_bar_time("2010-01-05")}'
    )
    features_df = run(
        "price-features",
        inbox,
        tmp_path / "store",
        "--country",
        "peru",
        "--end",
        "2011",
    )
    expected = [("1.csv", log(2), None), ("2.csv", None, 2.0)]
    assert_rows_equal(
        features_df.select("file_path", "fwd_return", "change_vol"), expected
    )


def test_factor_table(run, inbox, tmp_path):
    (inbox / "f.csv").write_text(",Mkt-RF,RF\n198701, 1.5, 0.4\n198702, 1, 1\n")
    factors_df = run("factor-table", inbox / "f.csv", tmp_path / "store", "--rows", 1)
    assert_rows_equal(
        factors_df.select("month_start", "mkt_rf", "rf"),
        [(date(1987, 1, 1), 0.015, 0.4)],
    )


def test_curve_rates(run, inbox):
    (inbox / "base" / "20010102.zero_rate.csv").write_text(
        "days,rate\n10,1.0\n50,3.0\n"
    )
    (inbox / "torn.csv").write_text("rate,days\n1.0,10\n3.0,x\n")
    assert_rows_equal(
        run("curve-rates", inbox, "--maturity", 20).drop("file_path"),
        [("base", date(2001, 1, 2), "ok", 0.015), (None, None, "bad_curve", None)],
    )


def test_stream(run, spark, tmp_path):
    create_df(spark, "exchange_pairs", [(2, "G", 7), (1, "G", 9)]).write.parquet(
        str(tmp_path / "landing")
    )
    assert_rows_equal(
        run("stream", "exchange-groups", tmp_path / "landing", tmp_path / "store"),
        [(1, "G", 2, [9, 7])],
    )


def test_missing_file_prints_error_and_returns_nonzero_exit_code(spark, inbox, capsys):
    assert main(["read", str(inbox / "absent.feather")], spark) == 1
    assert "file does not exist" in capsys.readouterr().err
