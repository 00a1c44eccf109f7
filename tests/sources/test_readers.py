from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyarrow import feather

from tests.awkward import serialize_table
from tests.support import assert_rows_equal, configured, create_df, table_to_rows
from tickloom.sources.feather import read_feather, write_feather
from tickloom.sources.lines import read_lines
from tickloom.sources.readers import read_csv, read_csv_head, read_table
from tickloom.sources.tables import conform_to_schema

SAMPLE_TABLE = pa.table(
    {
        "id": [2**62 + i for i in range(40)],
        "a.name": ['x, "y" \\', None, " é ", "z"] * 10,
    }
)


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("t.csv", "csv"),
        ("t.txt.CSV", "csv"),
        ("t.Parquet", "parquet"),
        ("a b%20.feather", "feather"),
        ("t.feather", "feather1"),
    ],
)
def test_format_is_inferred_from_file_extension(spark, tmp_path, name, kind):
    (tmp_path / name).write_bytes(serialize_table(SAMPLE_TABLE, kind))
    assert_rows_equal(
        read_table(spark, str(tmp_path / name)), table_to_rows(SAMPLE_TABLE)
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path / name), "`a.name` string, id bigint"),
        table_to_rows(SAMPLE_TABLE.select([1, 0])),
    )


@pytest.mark.parametrize(
    "name", ["absent.csv", "absent.feather", "absent.txt", "*.parquet"]
)
def test_missing_file_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="file does not exist"):
        read_table(spark, str(tmp_path / name))


def test_format_errors_are_not_reported_as_missing_files(spark, tmp_path):
    # Synthetic CSV content saved with a wrong or missing extension.
    for name in ("t.txt", "csv", "t.parquet"):
        (tmp_path / name).write_bytes(serialize_table(SAMPLE_TABLE, "csv"))
    for name in ("t.txt", "csv"):
        with pytest.raises(ValueError, match="cannot tell the format"):
            read_table(spark, str(tmp_path / name))
    with pytest.raises(Exception, match="(?i)footer"):
        read_table(spark, str(tmp_path / "t.parquet"))
    assert read_table(spark, str(tmp_path / "t.txt"), file_format="csv").count() == 40


def test_csv_with_explicit_schema_reads_na_tokens_as_null(spark, tmp_path):
    (tmp_path / "t.csv").write_text(",Close,Other\n2001-01-01,NA,x\nnull,1.5,y\n")
    df = read_csv(spark, str(tmp_path), "_c0 string, Close double").withColumnsRenamed(
        {"_c0": "Date"}
    )
    assert df.columns == ["Date", "Close"]
    assert_rows_equal(df, [("2001-01-01", None), (None, 1.5)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_are_preserved_and_other_files_stay_splittable(
    spark, tmp_path, line_end
):
    notes = ["two\nlines", "a\r\n\r\nb\r", 'say "hi",\n\n', "plain"]
    records = [
        "id,note",
        *(
            f'{id},"{note.replace(chr(34), 2 * chr(34))}"'
            for id, note in enumerate(notes)
        ),
    ]
    (tmp_path / "line breaks.csv").write_bytes(line_end.join([*records, ""]).encode())
    assert_rows_equal(read_csv(spark, str(tmp_path)), enumerate(notes))
    (tmp_path / "plain [1].csv").write_text("id,note\n" + '9,"x, y"\n' * 2000)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(spark, str(tmp_path), "id int, note string")
        assert df.rdd.getNumPartitions() > 5
        assert_rows_equal(df, [*enumerate(notes), *[(9, "x, y")] * 2000])


@pytest.mark.parametrize(
    "schema", [None, "_c0 int, `Mkt-RF` double, HML double, RF double"]
)
def test_files_with_different_column_order_are_unioned_by_name(spark, tmp_path, schema):
    (tmp_path / "a.csv").write_text(",Mkt-RF,HML\n200001,1.5,3\n")
    (tmp_path / "b.csv").write_text(",HML,RF,Mkt-RF\n200002,3.5,0.1,1.5\n")
    assert_rows_equal(
        read_csv(spark, str(tmp_path), schema),
        [(200001, 1.5, 3.0, None), (200002, 1.5, 3.5, 0.1)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_uncastable_value_is_null_regardless_of_ansi_mode(spark, tmp_path, ansi):
    (tmp_path / "a.csv").write_text("id,close\n1,halted\n")
    (tmp_path / "b.csv").write_text("close,id\n2,2\n")
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            read_csv(spark, str(tmp_path), "id int, close double"),
            [(1, None), (2, 2.0)],
        )
        assert_rows_equal(read_csv(spark, str(tmp_path)), [(1, "halted"), (2, "2")])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a b+c/long.csv": [str(i) if i % 7 else "" for i in range(3000)],
        "short.csv": ["x", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines,
        [(name, *line) for name in files for line in enumerate(files[name], start=1)],
    )


def test_read_csv_head_parses_only_first_rows_of_each_file(
    spark, tmp_path, either_plan
):
    monthly_rows = "".join(f"{190001 + i},  {i}.5\n\n" for i in range(12))
    (tmp_path / "a.csv").write_text(f",SMB\n{monthly_rows}Yearly block\n,SMB\n")
    (tmp_path / "b.csv").write_text(",HML,SMB\n200001,1,NA\n")
    expected = [("a.csv", 2 + 2 * i, 190001 + i, i + 0.5) for i in range(12)] + [
        ("b.csv", 2, 200001, None)
    ]
    assert_rows_equal(
        read_csv_head(spark, str(tmp_path), 12, "_c0 int, SMB double"), expected
    )


@pytest.mark.parametrize("kind", ["feather", "feather1"])
def test_feather_file_is_split_into_multiple_partitions(spark, tmp_path, kind):
    (tmp_path / "t.feather").write_bytes(serialize_table(SAMPLE_TABLE, kind))
    df = read_feather(spark, str(tmp_path), piece_bytes=200)
    assert df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, table_to_rows(SAMPLE_TABLE))


def test_feather_types_unsupported_by_spark_are_widened(spark, tmp_path):
    columns = {
        "small": pa.array([255], pa.uint8()),
        "huge": pa.array([2**64 - 1], pa.uint64()),
        "category": pa.array(["usa"]).dictionary_encode(),
        "long_text": pa.array(["x"], pa.large_string()),
        "moment": pa.array([1_500], pa.timestamp("ns")),
        "day": pa.array([date(2001, 2, 3)], pa.date64()),
    }
    feather.write_feather(pa.table(columns), tmp_path / "t.feather")
    expected = (
        255,
        Decimal(2**64 - 1),
        "usa",
        "x",
        datetime(1970, 1, 1, microsecond=1),
        date(2001, 2, 3),
    )
    assert_rows_equal(read_feather(spark, str(tmp_path)), [expected])


@pytest.mark.parametrize("size", [0, 40])
def test_write_feather_round_trips_with_multiple_record_batches(spark, tmp_path, size):
    rows = table_to_rows(SAMPLE_TABLE)[:size]
    output_dir = tmp_path / "out"
    df = create_df(spark, "id bigint, name string", rows)
    write_feather(df.repartition(3), str(output_dir))
    assert_rows_equal(read_feather(spark, str(output_dir)), rows)
    assert size == 0 or all(
        pa.ipc.open_file(file).num_record_batches > 1
        for file in output_dir.glob("*.feather")
    )
    with pytest.raises(FileExistsError):
        write_feather(df, str(output_dir))


def test_conform_to_schema_casts_types_and_rejects_missing_columns(spark):
    files_df = create_df(spark, "curve_id int, file_path string", [(1, "x")])
    assert conform_to_schema(files_df, "curve_files").dtypes == [
        ("curve_id", "bigint"),
        ("file_path", "string"),
    ]
    with pytest.raises(
        ValueError, match=r"curve_knots lacks the column\(s\) tenor_days, rate"
    ):
        conform_to_schema(files_df, "curve_knots")
