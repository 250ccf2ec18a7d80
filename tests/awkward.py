"""A small, fully synthetic test dataset covering the edge cases that the schemas allow."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barwright.sources.schemas import SCHEMAS
from tests.building import make_arrow_table

HOT = "HOT.ZQ"
TICKERS = [
    HOT,
    "10.ZQ",
    "2.zq",
    "3.ZV",
    "3.ZV ",
    "a.b. zv",
    "NODOT",
    "",
    "É.ZQ",
    'Q"U,O\nTE.ZV',
]

# Deliberately corrupted values.
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    0.00005,
    12.34565,
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "NaN",
        "inf",
        "-Infinity",
        "12.5d",
        "7f",
        "0x1p3",
        "1,234.5",
        "1e18",
    ),
    *(
        "1e",
        "--1",
        "1 2",
        "\t5",
        "5\n",
        "٣",
        ".",
        " 27.5 ",
        "+27.5",
        "1200E-2",
        ".5",
        "5.",
        "-0",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2017-02-30",
        "2017-03",
        "31/12/2016",
        "2016-5-1",
        "2016-05-01T00",
        "0000-01-01",
    ),
    *(
        "2016-05-01\n",
        " 2016-05-02 ",
        "2009-12-31",
        "2010-01-01",
        "2017-12-27",
        "2017-12-28",
    ),
]

FLAT_FILES = [
    None,
    "",
    "\r\n\n",
    "Too many requests",
    "Date,Open,High,Low,Close,Adj Close,Volume",
    "\n INDEX , Close\t,open,HIGH,low,Volume,Notes\r\n2011-01-03,2,1,3,1,2.5,x\r\n\r\n2011-01-04,2",
    "index,Date,Close,Close,Open,High,Low,Volume\n0,2011-01-05,4,5,4,4,4,3.5\n1,junk,4,5,4,4,4,1,9",
    "Date,Open,High,Low,Close,Adj Close,Volume\n2009-12-31,1,1,1,1,1,1\n"
    "2010-01-01,1,1,1,1,,1\n \n,",
    "Date,Close\n2011-01-03,7\n2011-01-03,7\r",
]
WIDE_FILES = [
    (["10.ZQ"], None),
    ([], "Ticker,10.ZQ\nPrice,Close\n2011-01-03,1"),
    (["10.ZQ"], "Ticker,10.ZQ"),
    (
        ["Ticker", "10.ZQ", "3.ZV"],
        "Ticker,10.ZQ,10.ZQ,3.ZV\nPrice,Close,Close\n2011-01-03,1,2,3",
    ),
    (["10.ZQ", "Close"], "Ticker,10.ZQ,Close\nPrice,Open,10.ZQ\n2011-01-03,1,2"),
    (
        ["2.zq", "2.zq", None, "2.ZQ", "ABSENT.ZQ"],
        "Price, OPEN ,High,Low,Close,Adj Close,Volume,Close\r\n\r\n"
        "Ticker,2.zq,2.zq,2.zq,2.zq,2.zq,2.zq,3.ZV\r\n"
        "2011-01-03,1,2,0.5,1.23455,1.1,10,9,surplus\r\n2011-01-04,,,,,,\r\njunk,1\r\n",
    ),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    universe_rows = [
        (ticker, name) for ticker in TICKERS[:-1] for name in ("Zeta", 'Ärm, "A"', None)
    ]
    tables = {
        "universe": [
            *universe_rows,
            ("hot.zq", "Alpha"),
            ("SILENT.ZQ", None),
            ("JUNK.ZQ", "Junk"),
        ],
        "prices": _generate_prices(rng),
        "provider_bars": _generate_deliveries(rng),
        "provider_files": [
            (file_id, "2.zq", body) for file_id, body in enumerate(FLAT_FILES)
        ],
        "provider_wide": [(file_id, *file) for file_id, file in enumerate(WIDE_FILES)],
        "rank_archive": _generate_ranks(rng),
        "regime_archive": _generate_labels(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: list, probability: float = 0.01
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_random_walk(
    rng: random.Random, start_date: date, step_days: int, num_bars: int, wild: bool
) -> list[tuple]:
    """Generate bars that follow a shared cycle. ``wild`` adds stale prices, spikes and splits."""
    bars, price = [], rng.uniform(20, 200)
    for i in range(num_bars):
        is_stale = wild and 300 <= i < 325
        if not is_stale:
            price *= 1 + 0.006 * math.sin(i / 18) + rng.gauss(0, 0.012)
            price *= _maybe_inject_edge_case(rng, 1, [0.5, 1.3], 0.004 * wild)
        close = round(
            price * _maybe_inject_edge_case(rng, 1, [1.5, 0.6], 0.01 * wild), 2
        )
        volume = 0 if is_stale else int(rng.choice([1, 2, 3, 4]) * 1e7 / price)
        bars.append(
            (
                start_date + timedelta(step_days * i),
                close,
                close + 1,
                close - 1,
                close,
                volume,
            )
        )
    return bars


def _generate_prices(rng: random.Random) -> list[tuple]:
    rows = []
    for i, ticker in enumerate(TICKERS):
        has_anomalies = i % 2 == 0
        bars = _generate_random_walk(rng, date(2013, 11, 1), 2, 487, has_anomalies)[
            8 * i : 487 - i % 3
        ]
        for bar_date, *ohlc, volume in bars:
            for _ in range(
                7 if ticker == HOT else _maybe_inject_edge_case(rng, 1, [0, 2])
            ):
                values = [
                    _maybe_inject_edge_case(
                        rng, value, EDGE_CASE_NUMBERS, 0.004 * has_anomalies
                    )
                    for value in ohlc
                ]
                traded_value = _maybe_inject_edge_case(
                    rng, ohlc[-1] * volume, EDGE_CASE_NUMBERS
                )
                key = (
                    _maybe_inject_edge_case(rng, bar_date, [None]),
                    _maybe_inject_edge_case(rng, ticker, [None]),
                )
                rows.append(
                    (
                        *key,
                        *values,
                        _maybe_inject_edge_case(rng, volume, [None, -5, 0]),
                        traded_value,
                    )
                )
    for duplicate_ticker, offset in (
        ("TWIN1.ZV", 0),
        ("TWIN2.ZV", 0),
        ("TWIN3.ZV", 100),
    ):
        rows += [
            (row[0], duplicate_ticker, *row[2:]) for row in rows if row[1] == "10.ZQ"
        ][offset:]
    rows += [(None, None, *[None] * 6)] * 2
    rows.append((date(2013, 12, 31), "2.zq", 1.0, 1.0, 1.0, 4e10, 10**6, 1.0))
    rng.shuffle(rows)
    return [(3 * line_number - 100, *row) for line_number, row in enumerate(rows)]


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    rows = []
    for ticker in TICKERS:
        for bar_date, *ohlc, volume in _generate_random_walk(
            rng, date(2016, 4, 2), 2, 320, wild=True
        ):
            for _ in range(
                4 if ticker == HOT else _maybe_inject_edge_case(rng, 1, [0, 2, 3], 0.1)
            ):
                delay = timedelta(hours=rng.choice([12, 12, 23.99, 24, 24 * 45]))
                close = _maybe_inject_edge_case(rng, ohlc[-1], [ohlc[-1] + 0.25], 0.2)
                adj_close = close * (0.9 if bar_date.year == 2016 else 1)
                values = (
                    *ohlc[:-1],
                    close,
                    adj_close,
                    volume + rng.choice([0, 0, 0.5]),
                )
                rows.append(
                    (
                        datetime.combine(bar_date, time(), UTC) + delay,
                        _maybe_inject_edge_case(
                            rng, ticker, [None, ticker.lower(), f" {ticker}"]
                        ),
                        _maybe_inject_edge_case(
                            rng, str(bar_date), EDGE_CASE_DATES, 0.02
                        ),
                        *(
                            _maybe_inject_edge_case(rng, str(value), EDGE_CASE_STRINGS)
                            for value in values
                        ),
                    )
                )
    rows.append(
        (datetime(2017, 1, 1, tzinfo=UTC), "JUNK.ZQ", "2017-01-01", *["N/A"] * 6)
    )
    rng.shuffle(rows)
    rows_with_ids = [(bar_id, *row) for bar_id, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, 200) + rows_with_ids[:1] * 1500


def _generate_ranks(rng: random.Random) -> list[tuple]:
    ranks = ["1", "2", "3", "3.75", "4", "5.9", "10", "11", "0", "-0.5", "-2", "9e17"]
    return [
        (
            _maybe_inject_edge_case(
                rng, str(date(2012, 1, 1) + timedelta(7 * week)), EDGE_CASE_DATES, 0.1
            ),
            _maybe_inject_edge_case(rng, rng.choice(TICKERS), [None], 0.1),
            _maybe_inject_edge_case(rng, rng.choice(ranks), EDGE_CASE_STRINGS, 0.2),
        )
        for week in range(30)
        for _ in range(8)
    ]


def _generate_labels(rng: random.Random) -> list[tuple]:
    flags = ["True", "1", " YES ", "\ttrue\n", "y", "t", "no", "", None]
    return [
        (
            line_number,
            _maybe_inject_edge_case(
                rng,
                str(date(2001, 1, 1) + timedelta(line_number // 3 * 9)),
                EDGE_CASE_DATES,
                0.03,
            ),
            rng.choice(flags),
            _maybe_inject_edge_case(
                rng, f"0.{rng.randrange(10**6):06d}5", EDGE_CASE_STRINGS, 0.05
            ),
            _maybe_inject_edge_case(rng, "True", flags, 0.2),
            _maybe_inject_edge_case(
                rng,
                "Risk-On" if line_number % 17 < 9 else "Risk-Off",
                ["risk-on", None],
                0.1,
            ),
        )
        for line_number in range(500)
    ]
