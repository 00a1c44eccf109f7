"""Header names and data types of the price columns in source files."""

from tickloom.sources.deliveries import FileColumn

PRICE_FILE_COLUMNS = {
    "date_text": FileColumn("Date", "string"),
    "close_price": FileColumn("Close", "double"),
    "volume": FileColumn("Volume", "bigint"),
    "ticker": FileColumn("Ticker", "string"),
    "country": FileColumn("Country", "string"),
}
