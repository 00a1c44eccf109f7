import csv
import io
import random

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tickloom.functions.text import split_csv, unquote


def _fields(spark, lines):
    df = create_df(spark, "line string", [(line,) for line in lines])
    return df.select("line", F.transform(split_csv(df.line), unquote))


def test_split_csv_round_trips_stdlib_writer_output(spark):
    rng = random.Random(3)
    expected = []
    for _ in range(300):
        fields = [
            "".join(rng.choices('ab ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        expected.append((buffer.getvalue(), fields))
    assert_rows_equal(_fields(spark, [line for line, _ in expected]), expected)


def test_malformed_quoting_returns_null(spark):
    # These lines are intentionally malformed.
    lines = ['"open', 'a,"b"c', 'a"b', '"a""', ' "a"']
    assert_rows_equal(_fields(spark, lines), [(line, None) for line in lines])


def test_long_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'x"",' * 200_000 + '"'
    assert_rows_equal(_fields(spark, [line]), [(line, ["1", 'x",' * 200_000])])
