"""Table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bar column names in raw files and the cleaned table.
RAW_PRICES = ("open", "high", "low", "close", "adj_close")
RAW_VALUES = (*RAW_PRICES, "volume")
RAW_FIELDS = ("date", *RAW_VALUES, "ticker")

# The corresponding column names in the star schema.
FACT_PRICES = ("open_price", "high_price", "low_price", "close_price", "adjusted_close")
FACT_VALUES = (*FACT_PRICES, "volume")
FACT_KEY = ("stock_id", "trade_date")

# Either column identifies a stock. Grouping by both reuses an existing partitioning on `stock_id`.
STOCK_COLUMNS = ("stock_id", "ticker")

# Feature columns in model input order, and the label column.
FEATURES = (
    "daily_return",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_4",
    "lag_5",
    "ma_5",
    "ma_10",
    "ma_20",
    "volatility_10",
    "volume_change",
)
TARGET = "target_next_day_up"

_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG, _TEXT = LongType(), StringType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_BAR_TYPES = {
    "date": _DATE,
    **dict.fromkeys(RAW_PRICES, _DOUBLE),
    "volume": _LONG,
    "ticker": _TEXT,
}
_FACT_BAR_TYPES = {
    "trade_date": _DATE,
    **dict.fromkeys(FACT_PRICES, _DOUBLE),
    "volume": _LONG,
}

WATCHLIST = _table(ticker=_TEXT)
COMPANIES = _table(ticker=_TEXT, company_name=_TEXT, sector=_TEXT, label=_TEXT)
RAW_FILES = _table(file_name=_TEXT, content=_TEXT)
RAW_BARS = _table(row_id=_LONG, source_file=_TEXT, **dict.fromkeys(RAW_FIELDS, _TEXT))
LANDED_BARS = _table(**_RAW_BAR_TYPES)
TYPED_BARS = _table(row_id=_LONG, source_file=_TEXT, **_RAW_BAR_TYPES)
CLEANED_BARS = _table(
    row_id=_LONG, source_file=_TEXT, **_RAW_BAR_TYPES, company_name=_TEXT
)
STOCKS = _table(stock_id=_LONG, ticker=_TEXT, company_name=_TEXT, sector=_TEXT)
DAILY_PRICES = _table(price_id=_LONG, stock_id=_LONG, **_FACT_BAR_TYPES)
PRICE_UPDATES = _table(
    update_id=_LONG, stock_id=_LONG, **_FACT_BAR_TYPES, published_at=TimestampNTZType()
)
FEATURED_BARS = _table(
    stock_id=_LONG,
    ticker=_TEXT,
    company_name=_TEXT,
    **_FACT_BAR_TYPES,
    **dict.fromkeys(FEATURES, _DOUBLE),
    target_next_day_up=_INT,
    next_return=_DOUBLE,
)
FORECAST_LOG = _table(
    forecast_id=_LONG,
    model=_TEXT,
    stock_id=_LONG,
    trade_date=_DATE,
    label=_INT,
    prediction=_INT,
    score=_DOUBLE,
)
PREDICTIONS = _table(
    model=_TEXT,
    ticker=_TEXT,
    trade_date=_DATE,
    label=_INT,
    prediction=_INT,
    score=_DOUBLE,
)
HISTORY_END_DATES = _table(stock_id=_LONG, last_date=_DATE)
DAILY_PREDICTIONS = _table(
    stock_id=_LONG,
    ticker=_TEXT,
    trade_date=_DATE,
    close_price=_DOUBLE,
    label=_INT,
    prediction=_INT,
    score=_DOUBLE,
)

# Tables that a data directory may contain, each stored as `<name>.parquet`.
TABLES = {
    "watchlist": WATCHLIST,
    "companies": COMPANIES,
    "raw_files": RAW_FILES,
    "raw_bars": RAW_BARS,
    "stocks": STOCKS,
    "daily_prices": DAILY_PRICES,
    "price_updates": PRICE_UPDATES,
    "forecast_log": FORECAST_LOG,
}
