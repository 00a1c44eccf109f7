"""Generate small input tables dense with edge cases: nulls, NaN, duplicates, ties, malformed text and key skew.

All data is synthetic, including the corrupted lines and files.
"""

import io
import random
import warnings
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import csv, feather

TICKERS = [
    "AAA",
    "aaa",
    " AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "Ω",
    "Ａ",
    "\U0001f4c8",
    "FLAT",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2003",
    "2003-02-29 00:00:00-05:00",
    "2004-03-01 24:00:00-05:00",
    "2004-03-01 00:00:00+18:01",
    "2004-03-01 00:00:00-05:00\n",
    "2004-03-01T00:00:00-05:00",
    "200x-01-01 00:00:00-05:00",
    "٢٠٠٤-03-01 00:00:00-05:00",
]
UTC_OFFSETS = ["-05:00", "-05:00", "-05:00", "+00:00", "+09:00", "+18:00", "-18:00"]


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, share: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_bar(
    rng: random.Random, ticker: str, timestamp: str, share: float = 0.06
) -> dict:
    close = 7.0 if ticker == "FLAT" else rng.uniform(5, 15)
    return {
        "date_text": _maybe_edge_case(rng, timestamp, INVALID_TIMESTAMPS, share / 2),
        "close_price": _maybe_edge_case(
            rng, close, [None, nan, 0.0, -1.0, inf, -inf], share
        ),
        "volume": _maybe_edge_case(
            rng, rng.randrange(1, 900), [None, None, 0, -1, 5_000, 3 * 10**9], share
        ),
        "ticker": _maybe_edge_case(rng, ticker, [None, ""], share / 2),
        "country": _maybe_edge_case(
            rng, "usa", [None, "", "USA", "a/b=ø%", "12"], share
        ),
    }


def _generate_price_bars(rng: random.Random) -> list[dict]:
    bars = []
    for ticker in TICKERS:
        for offset in rng.sample(range(900), rng.choice([70, 330])):
            bars.append(
                _generate_bar(
                    rng,
                    ticker,
                    f"{date(2003, 9, 1) + timedelta(offset)} 00:00:00-05:00",
                )
            )
    for _ in range(len(bars) // 2):
        timestamp = datetime(2005, 12, 20) + timedelta(hours=rng.randrange(400))
        bars.append(
            _generate_bar(
                rng, "QUVORZ", f"{timestamp}{rng.choice(UTC_OFFSETS)}", share=0.4
            )
        )
    bars += [_generate_bar(rng, "BBB", "2000-01-01 00:00:00-05:00") for _ in range(200)]
    bars.sort(
        key=lambda bar: _maybe_edge_case(
            rng, bar["date_text"] or "", ["2004", "2005", "9"]
        )
    )
    codes = [
        _maybe_edge_case(rng, 1 + len(bar["ticker"] or "") % 2, [None, 99], 0.05)
        for bar in bars
    ]
    extra_columns = {"industry": "line\nbreak", "remark": ""}
    return [
        {"row_no": (i - 50) << 33, **bar, "exchange_code": codes[i], **extra_columns}
        for i, bar in enumerate(bars)
    ]


def _generate_price_updates(rng: random.Random, bars: list[dict]) -> list[dict]:
    targets = [
        *rng.sample(bars, 40),
        *[{"ticker": "NEW", "date_text": "2004-01-05 00:00:00-05:00"}] * 20,
    ]
    updates = []
    for update_no in range(-5, 150):
        target = rng.choice(targets)
        issued_at = datetime(2006, 7, rng.randint(1, 4), tzinfo=UTC)
        metadata = {
            "update_no": update_no,
            "batch_no": np.int32(rng.randrange(3)),
            "issued_at": issued_at,
        }
        bar = _generate_bar(rng, target["ticker"], target["date_text"], 0.2)
        updates.append({**metadata, **bar, "withdrawn": rng.random() < 0.3})
    return updates + rng.choices(updates, k=30)


def _build_line_records(
    rng: random.Random, lines_by_path: dict[str, list[str]]
) -> list[dict]:
    records = []
    for path, lines in lines_by_path.items():
        start, step = rng.choice([(1, 1), (-4, 3), (10**12, 10**9)])
        for i, line in enumerate(lines):
            records.append(
                {"file_path": path, "line_no": start + i * step, "line_text": line}
            )
    return records


def _generate_price_lines(rng: random.Random) -> list[dict]:
    edge_fields = [
        '""',
        "NA",
        '"null"',
        "1e3",
        "+7",
        " 7",
        "1.",
        "inf",
        "9" * 19,
        '"a,""b"""',
        '"open',
        'a"b',
        "\\",
    ]
    files = {
        "bare.csv": ["Date,Close,Volume,Ticker,Country"],
        "blank.csv": ["", "x"],
        "torn.csv": ['"Date,Close', "1,2"],
    }
    for file_no, num_rows in enumerate([150, 40, 40, 10]):
        close_name = "Close" if file_no < 3 else "close"
        header = rng.sample(
            ["Date", close_name, "Volume", '"Ticker"', "Country", '"Re,mark"'], 6
        )
        lines = [",".join(header)]
        for _ in range(num_rows):
            bar = _generate_bar(
                rng,
                rng.choice(TICKERS[:2]),
                f"2001-01-{rng.randint(10, 31)} 00:00:00-05:00",
            )
            values_by_initial = dict(zip("DCVTK", bar.values()))
            values = [
                values_by_initial.get(
                    name.strip('"').replace("Country", "K")[0].upper()
                )
                for name in header
            ]
            fields = [
                _maybe_edge_case(rng, "" if value is None else str(value), edge_fields)
                for value in values
            ]
            lines.append(
                ",".join(
                    _maybe_edge_case(
                        rng, fields, [[], [" "], fields[:3], [*fields, ""], header]
                    )
                )
            )
        files[f"feed/{file_no}.csv"] = lines
    return _build_line_records(rng, files)


def serialize_table(table: pa.Table, file_format: str) -> bytes:
    """Serialize a table to bytes in ``csv``, ``parquet``, ``feather`` or ``feather1`` (Feather V1) format."""
    sink = io.BytesIO()
    with warnings.catch_warnings(action="ignore"):
        match file_format:
            case "csv":
                csv.write_csv(table, sink)
            case "parquet":
                pq.write_table(table, sink, row_group_size=7)
            case "feather":
                feather.write_feather(table, sink, chunksize=7)
            case "feather1":
                feather.write_feather(table, sink, version=1)
    return sink.getvalue()


def _generate_price_files(rng: random.Random) -> list[dict]:
    files = []
    for file_no in range(60):
        bars = [
            _generate_bar(
                rng, rng.choice(TICKERS[:3]), f"2001-01-0{rng.randint(1, 9)}", 0.3
            )
            for _ in range(20)
        ]
        table = pa.Table.from_pylist(bars).rename_columns(
            ["Date", "Close", "Volume", "Ticker", "Country"]
        )
        table = table.select(rng.sample(range(5), rng.choice([4, 5, 5]))).slice(
            0, rng.choice([0, 5, 20])
        )
        fmt = rng.choice(["csv", "parquet", "feather", "feather1"])
        content = serialize_table(table, fmt)
        corrupt_contents = [None, b"", b"\xff\xfe" if fmt == "csv" else content[:-9]]
        extension = _maybe_edge_case(
            rng,
            f".{fmt.rstrip('1')}",
            [f".txt.{fmt.rstrip('1').upper()}", ".bak", ""],
            0.3,
        )
        path = f"drop.csv/day {file_no}{extension}"
        content = _maybe_edge_case(rng, content, corrupt_contents, 0.25)
        files.append(
            {"file_id": file_no << 33, "file_path": path, "file_bytes": content}
        )
    return files


def _generate_factor_lines(rng: random.Random) -> list[dict]:
    headers = [",Mkt-RF,SMB,HML,RF", ", HML ,Extra,Mkt-RF,SMB", ",smb,HML"]
    files = {"north/2.csv": [headers[0]], "north": [headers[1], "199001,1,2,3,4"]}
    for path, num_rows in {
        "north/1.csv": 1400,
        "north/3.csv": 60,
        "north/4.csv": 60,
        "nörth/1.csv": 30,
        "/x": 9,
    }.items():
        lines = [rng.choice(headers)]
        for i in range(num_rows):
            edge_months = [" 190001 ", "190013", "000001", "1990", "+19001"]
            month = _maybe_edge_case(
                rng, f"{1900 + i // 12}{i % 12 + 1:02d}", edge_months
            )
            edge_values = ["", "NaN", ".50", "-100", "\t1"]
            values = [
                _maybe_edge_case(rng, f" {rng.choice([0.5, -1.25])}", edge_values)
                for _ in range(5)
            ]
            line = ",".join([month, *values[: rng.choice([2, 4, 4, 5])]])
            lines.append(_maybe_edge_case(rng, line, ["", "  ", "End"], 0.05))
        files[path] = lines
    return _build_line_records(rng, files)


def _generate_factor_months(rng: random.Random) -> list[dict]:
    month_codes = [
        year * 100 + month
        for year in range(2003, 2007)
        for month in range(14)
        if rng.random() > 0.02
    ]
    factors = ["mkt_rf", "smb", "hml", "rf"]
    return [
        {
            "month_code": code,
            **{
                name: _maybe_edge_case(rng, rng.uniform(-5, 5), [None, nan, inf], 0.005)
                for name in factors
            },
        }
        for code in [*month_codes, -1, 10**12]
    ]


def _generate_curve_files(rng: random.Random) -> list[dict]:
    invalid_paths = [
        "base/20040230.zero_rate.csv",
        "a/b/20040101.zero_rate.csv",
        "/20040101.zero_rate.csv",
        "base/x",
    ]
    paths = [
        f"{rng.choice(['base', 'base', 'Base'])}/2004{rng.randint(1, 12):02d}01.zero_rate.csv"
        for _ in range(40)
    ]
    return [
        {"curve_id": i, "file_path": _maybe_edge_case(rng, path, invalid_paths)}
        for i, path in enumerate(paths)
    ]


def _generate_curve_knots(rng: random.Random) -> list[dict]:
    knots = [(2, tenor, rng.uniform(-1, 5)) for tenor in range(-10, 3700, 10)]
    for curve in range(3, 43):
        tenors = _maybe_edge_case(
            rng,
            [7, *rng.sample(range(10, 3000, 10), 6), 3650],
            [[30], [30, 91], [40, 50]],
            0.2,
        )
        rows = [(curve, tenor, rng.uniform(-1, 5)) for tenor in tenors]
        invalid_knots = [
            (curve, None, 1.0),
            (curve, 5, None),
            (curve, 5, nan),
            (curve, 5, inf),
            (curve, tenors[0], 9.0),
        ]
        knots += rows + [_maybe_edge_case(rng, rows[0], invalid_knots, 0.25)] * 2
    return [dict(zip(["curve_id", "tenor_days", "rate"], knot)) for knot in knots]


def _generate_maturity(rng: random.Random) -> int | None:
    return _maybe_edge_case(
        rng,
        rng.randrange(5, 3000, 5),
        [None, -10, 0, 7, 30, 30, 3650, 3651, 2**63 - 1, -(2**63)],
        0.3,
    )


def _generate_rate_requests(rng: random.Random) -> list[dict]:
    curves = [
        _maybe_edge_case(rng, rng.randrange(45), [2, 2, 2, None], 0.5)
        for _ in range(500)
    ]
    requests = [
        {
            "request_id": i - 9,
            "curve_id": curve,
            "maturity_days": _generate_maturity(rng),
        }
        for i, curve in enumerate(curves)
    ]
    return requests + rng.choices(requests, k=50) + requests[:1] * 100


def _generate_cash_flows(rng: random.Random) -> list[dict]:
    flows = [
        {
            "flow_id": flow_id,
            "deal_id": _maybe_edge_case(rng, rng.randrange(120), [0], 0.3),
            "curve_set": _maybe_edge_case(rng, "base", [None, "Base", "other"]),
            "value_date": _maybe_edge_case(
                rng,
                date(2004, rng.randint(1, 12), rng.randint(1, 2)),
                [None, date(1500, 1, 1)],
            ),
            "maturity_days": _generate_maturity(rng),
            "amount": _maybe_edge_case(
                rng, rng.uniform(1, 1e4), [None, nan, inf, 0.0, -50.0]
            ),
        }
        for flow_id in range(400)
    ]
    return flows + rng.choices(flows, k=40)


def _generate_exchange_pair(rng: random.Random) -> tuple[str | None, int | None]:
    group = _maybe_edge_case(
        rng,
        f"G{rng.randrange(150)}",
        ["BIG"] * 8 + [None, "", "big", "é", "e\u0301"],
        0.5,
    )
    return group, _maybe_edge_case(rng, rng.randrange(500), [None, 1, 2], 0.1)


def _generate_exchange_lists(rng: random.Random) -> list[dict]:
    rows = []
    for list_id in range(30):
        groups, codes = map(
            list, zip(*[_generate_exchange_pair(rng) for _ in range(20)])
        )
        groups, codes = (
            _maybe_edge_case(rng, items, [None, [], items[:1], items[:9]], 0.4)
            for items in (groups, codes)
        )
        rows.append(
            {"list_id": list_id, "exchange_groups": groups, "exchange_codes": codes}
        )
    return rows


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    bars = _generate_price_bars(rng)
    pairs = [((i - 20) * 9_000, *_generate_exchange_pair(rng)) for i in range(400)]
    tables = {
        "price_bars": bars,
        "price_updates": _generate_price_updates(rng, bars),
        "price_lines": _generate_price_lines(rng),
        "price_files": _generate_price_files(rng),
        "factor_lines": _generate_factor_lines(rng),
        "factor_months": _generate_factor_months(rng),
        "curve_files": _generate_curve_files(rng),
        "curve_knots": _generate_curve_knots(rng),
        "rate_requests": _generate_rate_requests(rng),
        "cash_flows": _generate_cash_flows(rng),
        "exchange_pairs": [
            dict(zip(["pos", "exchange_group", "exchange_code"], pair))
            for pair in pairs
        ],
        "exchange_lists": _generate_exchange_lists(rng),
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )
