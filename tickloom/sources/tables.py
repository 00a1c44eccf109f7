"""Input table schemas, and loaders that read each table from ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickloom.filesystem import require_path_exists

PRICE_COLUMNS = {
    "date_text": "string",
    "close_price": "double",
    "volume": "bigint",
    "ticker": "string",
    "country": "string",
}

# Required columns for each table. Extra columns, such as a bar's exchange_code, are passed through.
TABLES = {
    "price_bars": {"row_no": "bigint", **PRICE_COLUMNS},
    "price_updates": {
        "update_no": "bigint",
        "batch_no": "int",
        "issued_at": "timestamp",
        **PRICE_COLUMNS,
        "withdrawn": "boolean",
    },
    "price_lines": {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    "price_files": {"file_id": "bigint", "file_path": "string", "file_bytes": "binary"},
    "factor_lines": {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    "factor_months": {
        "month_code": "bigint",
        "mkt_rf": "double",
        "smb": "double",
        "hml": "double",
        "rf": "double",
    },
    "curve_files": {"curve_id": "bigint", "file_path": "string"},
    "curve_knots": {"curve_id": "bigint", "tenor_days": "bigint", "rate": "double"},
    "rate_requests": {
        "request_id": "bigint",
        "curve_id": "bigint",
        "maturity_days": "bigint",
    },
    "cash_flows": {
        "flow_id": "bigint",
        "deal_id": "bigint",
        "curve_set": "string",
        "value_date": "date",
        "maturity_days": "bigint",
        "amount": "double",
    },
    "exchange_pairs": {
        "pos": "bigint",
        "exchange_group": "string",
        "exchange_code": "bigint",
    },
    "exchange_lists": {
        "list_id": "bigint",
        "exchange_groups": "array<string>",
        "exchange_codes": "array<bigint>",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's required columns as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLES[table].items())


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Fail fast with a ``ValueError`` listing all required columns that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{label} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against a table's declared schema and cast any columns whose types differ."""
    schema = TABLES[table]
    require_columns(df, schema, table)
    casts = {
        name: df[name].cast(schema[name])
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = f"{data_dir}/{table}.parquet"
    require_path_exists(spark, path)
    return conform_to_schema(spark.read.parquet(path), table)


def load_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, table) for table in tables]
