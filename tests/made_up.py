"""Synthetic test data: tickers, companies, prices and malformed text."""

import datetime
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from barloom import schemas
from barloom.operators.star import Star

VENDOR_BARS = StructType(
    [
        schemas.RAW_BARS["row_id"],
        StructField("symbol", StringType()),
        *schemas.LANDED_BARS[:-1],
    ]
)
SCHEMAS = {**schemas.TABLES, "vendor_bars": VENDOR_BARS}

HEADER = "date,open,high,low,close,adj_close,volume,ticker"
LARGE_ID = 2**62


def day(number: int) -> datetime.date:
    """Return the date `number` business days after Tuesday, 2 January 2018."""
    return np.busday_offset("2018-01-02", number).item()


def _to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def write_file(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows of the named input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_data_folder(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table to `<name>.parquet` in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def values(
    close: float, volume: int | None = 100, adj_close: float | None = None
) -> tuple:
    """Return the open, high, low, close, adjusted close and volume of a valid bar."""
    return (close, close * 1.25, close * 0.75, close, adj_close or close, volume)


def make_raw_bar(
    row_id: int, number: int = 0, source_file: str = "a_raw.csv", **overrides
) -> tuple:
    """Build a raw bar dated `day(number)` from valid defaults and any field overrides."""
    defaults = (str(day(number)), "10", "12", "9", "11", "11", "100", "AAA")
    return (
        row_id,
        source_file,
        *{**dict(zip(schemas.RAW_FIELDS, defaults)), **overrides}.values(),
    )


def update(
    update_id: int, stock_id: int, number: int, close: float, hour=0, volume=100
) -> tuple:
    """Build a price update for `day(number)`, published `hour` hours after the start of 2022."""
    published_at = datetime.datetime(2022, 1, 1) + datetime.timedelta(hours=hour)
    return (update_id, stock_id, day(number), *values(close, volume), published_at)


def make_star_rows(
    closes_by_ticker: dict[str, list], volumes: list[int] | None = None
) -> dict[str, list[tuple]]:
    """Build star schema rows with one stock per ticker. A close of None means no bar that day."""
    stocks = [
        (n, ticker, f"{ticker} Ltd.", "Mills")
        for n, ticker in enumerate(closes_by_ticker, start=1)
    ]
    bars = [
        (
            stock_id,
            day(n),
            *values(float(close), volumes[n] if volumes else 100 + n % 7),
        )
        for stock_id, closes in enumerate(closes_by_ticker.values(), start=1)
        for n, close in enumerate(closes)
        if close is not None
    ]
    return {
        "stocks": stocks,
        "daily_prices": [(n, *bar) for n, bar in enumerate(bars, start=1)],
    }


def star(
    spark: SparkSession,
    closes_by_ticker: dict[str, list],
    volumes: list[int] | None = None,
) -> Star:
    """Return the output of `make_star_rows` as a `Star` of DataFrames."""
    return Star(
        *(
            table(spark, *entry)
            for entry in make_star_rows(closes_by_ticker, volumes).items()
        )
    )


def compound_log_returns(log_returns: np.ndarray, start: float = 50.0) -> list[float]:
    """Compound daily log returns into closing prices from an initial price of `start`."""
    return (start * np.exp(np.cumsum(log_returns))).tolist()


def _make_edge_case_series(rng: np.random.Generator) -> dict[str, list]:
    def sample_ma1_returns(length: int) -> np.ndarray:
        shocks = rng.normal(0, 0.02, length + 1)
        return shocks[1:] - 0.6 * shocks[:-1]

    correlated_returns = [sample_ma1_returns(560)]
    for _ in range(3):
        correlated_returns.append(
            0.88 * correlated_returns[-1] + 0.47 * sample_ma1_returns(560)
        )
    duplicate_closes = compound_log_returns(sample_ma1_returns(300))
    penny_closes = compound_log_returns(sample_ma1_returns(400), start=0.05)
    return {
        **{
            f"LINK{n}": compound_log_returns(returns, 20.0 * 5**n)
            for n, returns in enumerate(correlated_returns)
        },
        **dict.fromkeys(["TWIN.A", "TWIN-B", "TWIN/C"], duplicate_closes),
        "ÅHOLES": [
            None if n % 50 > 42 or n % 17 == 3 else close
            for n, close in enumerate(penny_closes)
        ],
        "LATE": [None] * 420 + compound_log_returns(sample_ma1_returns(140)),
        "FLAT": [76.440002] * 90,
        "FROZEN": compound_log_returns(sample_ma1_returns(400)) + [3.3] * 160,
        "RISING": [10 + n + 0.3 * (n % 2) for n in range(40)],
        "SPLIT": compound_log_returns(sample_ma1_returns(60), 90.0)
        + compound_log_returns(sample_ma1_returns(60), 30.0),
        "LEAP": [100.0, 150.0, 226.5, 100.0, 100.0, 12.125],
        **{
            f"s{n}": compound_log_returns(sample_ma1_returns(n))
            for n in (0, 1, 2, 3, 4, 5, 14, 15, 19, 20, 21, 24)
        },
    }


def _make_edge_case_star(rng: np.random.Generator) -> dict[str, list[tuple]]:
    sectors = ["Mills", 'Ships, "Ports"', "", " Cafés ", "Unknown"]
    stocks, bars = [], []
    for index, (ticker, closes) in enumerate(_make_edge_case_series(rng).items()):
        stock_id = LARGE_ID - 7 * index
        stocks.append(
            (stock_id, ticker, f'"Ünal", 商会\n{index % 9}', sectors[index % 5])
        )
        for n, close in enumerate(closes):
            edge_case_volumes = {31: 0, 32: 0, 45: -7000, 58: 2**33}
            volume = edge_case_volumes.get(n % 97, int(rng.integers(10**5, 10**6)))
            if close is not None:
                adj_close = close / 3 if ticker == "SPLIT" and n < 60 else close
                price_id = 10**12 + 3 * len(bars)
                bars.append(
                    (price_id, stock_id, day(n), *values(close, volume, adj_close))
                )
    return {"stocks": stocks, "daily_prices": bars}


def _make_edge_case_raw_bars(rng: np.random.Generator) -> list[tuple]:
    dirty_values = {
        "date": [
            None,
            "",
            "2019",
            "03/14/2019",
            "2019-02-30",
            "2018-1-5",
            "\xa02018-01-09 ",
        ],
        "ticker": [None, " ", "\taaa\t", "bbb\xa0", "çcc"],
        "close": [
            None,
            "NaN",
            "inf",
            "1,204.50",
            "11d",
            "0x1p3",
            "1e999",
            "+1.1e1",
            "-11",
            "50",
        ],
        "volume": [None, "n/a", "0", "-5", "0.9", "1000.9", "1e19", " 7 "],
        "low": ["0", "13", ".5", "9."],
    }
    rows = []
    for row_id in rng.permutation(900):
        price = f"{rng.uniform(9, 12):.6f}"
        fields = {"close": price, "ticker": ["AAA", "BBB", "DDD"][row_id % 3]}
        if row_id % 41 == 0:
            fields |= {"high": "40", "close": "30"}
        for name, choices in dirty_values.items():
            if rng.random() < 0.08:
                fields[name] = choices[rng.integers(len(choices))]
        file_name = f"f{row_id % 4}_raw.csv"
        rows.append(
            make_raw_bar(
                int(row_id) * 10**15, int(rng.integers(150)), file_name, **fields
            )
        )
    return rows


def _make_edge_case_raw_files() -> list[tuple]:
    line = "2020-01-02,10,12,9,11,11,100,AAA"
    return [
        (
            "plain_raw.csv",
            f"{HEADER}\n{line}\n{HEADER}\n{line},surplus\n2020-01-03,10\n \n,,,\n",
        ),
        ("_marked é_raw.csv", f"\N{BOM}\r\n\n{HEADER}\r\n\r\n{line}\r\n"),
        (
            "50%+ a:b=c_raw.csv",
            ' Ticker ,"note, long",Date,Adj Close,CLOSE,High,Low,Open,Volume,close,\n'
            '" bbb","said ""up"", twice",2020-01-06,5,11,12,9,10,"1e3",99\n'
            '"B""B",,2020-01-07,"1,204.50","",12,9,10,7',
        ),
        ("header_only_raw.csv", HEADER),
        ("narrow_raw.csv", "date,open,high,low,close\n2020-01-02,10,12,9,11"),
        ("empty_raw.csv", ""),
        ("other_RAW.csv", f"{HEADER}\n{line}"),
        ("old_raw.csv.bak", f"{HEADER}\n{line}"),
    ]


def _make_edge_case_vendor_bars(rng: np.random.Generator) -> list[tuple]:
    bars = [
        (symbol, day(n - 5), *values(close, int(rng.integers(1, 10**6))))
        for symbol in ("AAA", "B/B.Ü", 'C,"C', "L" * 300, "aaa", "UNASKED")
        for n, close in enumerate(compound_log_returns(rng.normal(0, 0.02, 80)))
    ]
    bars += [
        ("AAA", None, *values(10.0)),
        ("AAA", day(3), *values(math.nan, None)),
        ("AAA", day(4), *values(-1e-300)),
        ("AAA", day(90), *values(math.inf)),
        *[("B/B.Ü", day(n), *values(7.0 + n)) for n in range(10)],
    ]
    return [(int(n) * 1000, *bar) for n, bar in zip(rng.permutation(len(bars)), bars)]


def _make_edge_case_updates(rng: np.random.Generator, star_tables: dict) -> list[tuple]:
    stock_ids = [stock[0] for stock in star_tables["stocks"]][::2] + [404]
    updates = [
        update(
            update_id,
            stock_ids[rng.integers(len(stock_ids))],
            int(rng.integers(545, 590) if update_id % 9 else rng.integers(100)),
            float(rng.uniform(20, 34)),
            hour=int(rng.integers(3)),
            volume=0 if update_id % 23 == 0 else int(rng.integers(1, 10**6)),
        )
        for update_id in range(900)
    ]
    known_stock_id = stock_ids[0]
    published_at = datetime.datetime(2023, 1, 1)
    edge_cases = [
        update(1001, None, 570, 10.0),
        update(1002, known_stock_id, 570, math.nan, hour=9),
        update(1003, known_stock_id, 571, math.inf, hour=9),
        update(1004, known_stock_id, 572, -3.0, hour=9),
        update(1005, known_stock_id, 573, 10.0, hour=9, volume=None),
        (1006, known_stock_id, None, *values(10.0), published_at),
        (1007, known_stock_id, day(574), 10.0, 12.0, 9.0, 13.0, 13.0, 5, published_at),
        (1008, *star_tables["daily_prices"][200][1:], published_at),
    ]
    return updates + updates[:40] + edge_cases


def _make_edge_case_forecasts(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for forecast_id in range(900):
        label = int(rng.integers(2))
        noise = float(rng.random())
        model, label, score = [
            ("smooth_mODEL v2", label, (label + 2 * noise) / 3),
            ("tied", label, round(noise, 1)),
            (
                "Tied",
                [0, 1, None, 2][forecast_id % 4],
                [0.5, math.nan, math.inf][forecast_id % 3],
            ),
            ("no__scores_", label, None),
            ("one_label", 1, noise),
        ][forecast_id % 5]
        prediction = None if forecast_id % 31 == 0 else int(noise > 0.5)
        stock_id = LARGE_ID - 7 * int(rng.integers(-2, 8))
        date = day(230 + forecast_id % 61)
        rows.append((forecast_id, model, stock_id, date, label, prediction, score))
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small versions of all nine input tables, covering edge cases in random row order."""
    rng = np.random.default_rng(7)
    star_tables = _make_edge_case_star(rng)
    watchlist_tickers = [
        "AAA",
        " aaa\xa0",
        "b/b.ü",
        'c,"c',
        "l" * 300,
        "ABSENT",
        "",
        "\t",
        None,
    ]
    tables = {
        **star_tables,
        "raw_bars": _make_edge_case_raw_bars(rng),
        "raw_files": _make_edge_case_raw_files(),
        "vendor_bars": _make_edge_case_vendor_bars(rng),
        "price_updates": _make_edge_case_updates(rng, star_tables),
        "forecast_log": _make_edge_case_forecasts(rng),
        "watchlist": list(zip(watchlist_tickers)),
        "companies": [
            ("AAA", 'Alpha, "the first"', 'Ships, "Ports"', "Alpha"),
            ("BBB", None, None, None),
            ("B/B.Ü", "Bü", "", None),
            ("LINK0", "Link", "Mills", "Chain, first"),
            ("FLAT", "Flat", "Mills", None),
        ],
    }
    return {
        name: [rows[n] for n in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }
