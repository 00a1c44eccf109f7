"""Apply price corrections incrementally to the stored panel, its feature table and its version history.

A bar is keyed by ticker and date text. The version with the latest ``issued_at`` wins, with ties broken by the
highest ``update_no``, and any update takes precedence over the original bar. Because this ordering comes from
the data, batches may arrive late, more than once or out of order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import nan_to_null
from tickloom.operators.lookup import Lookup
from tickloom.operators.series import OrderedSeries, lookahead, so_far
from tickloom.plans.prices.features import price_features
from tickloom.plans.prices.study import DEFAULT_STUDY, StudyFilter
from tickloom.scratch import materialize, scratch_scope
from tickloom.sources.store import KeyedTable, StoredTable, hash_bucket_expr
from tickloom.sources.tables import PRICE_COLUMNS

BAR_KEY = ["ticker", "date_text"]
BAR_VALUE_COLUMNS = ["close_price", "volume", "country"]
VERSION_ORDER = ["issued_at", "update_no"]


def has_bar_key() -> Column:
    return F.col("ticker").isNotNull() & F.col("date_text").isNotNull()


def updates_to_versions(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert updates with a non-null key to bar versions, retaining any ``extra_columns``."""
    versions = updates.filter(has_bar_key()).withColumn(
        "close_price", nan_to_null(F.col("close_price"))
    )
    return versions.select(
        *BAR_KEY,
        "update_no",
        "issued_at",
        *BAR_VALUE_COLUMNS,
        "withdrawn",
        *extra_columns,
    )


def _store_initial_versions(
    bars: DataFrame, table: KeyedTable, **columns: Column
) -> None:
    """Create ``table`` from the latest input row per key, as a base version that any update supersedes."""
    version_defaults = {
        "update_no": F.lit(None).cast("bigint"),
        "issued_at": F.lit(None).cast("timestamp"),
        "withdrawn": F.lit(False),
    }
    versions = updates_to_versions(
        bars.select("row_no", *PRICE_COLUMNS).withColumns(version_defaults), "row_no"
    )
    table.create(versions.withColumns(columns), latest_by=["row_no"])


class PricePanel:
    """A stored panel with one current bar per key, plus quarantine tables for bars and updates with null keys."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._bars = KeyedTable(
            spark,
            f"{base_dir}/bars",
            BAR_KEY,
            VERSION_ORDER,
            bucket=hash_bucket_expr(spark, "ticker"),
        )
        self.batches = StoredTable(spark, f"{base_dir}/batches")
        self.keyless_bars = StoredTable(spark, f"{base_dir}/keyless_bars")
        self.keyless_updates = KeyedTable(
            spark, f"{base_dir}/keyless_updates", ["update_no"]
        )

    def start(self, bars: DataFrame) -> None:
        """Write the initial panel if it does not already exist."""
        if not self._bars.exists():
            self.keyless_bars.replace(
                bars.select("row_no", *PRICE_COLUMNS).filter(~has_bar_key())
            )
            _store_initial_versions(bars, self._bars)

    def apply(self, updates: DataFrame) -> None:
        """Upsert bars and delete withdrawn ones in a single commit."""
        self.keyless_updates.merge(updates.filter(~has_bar_key()))
        self._bars.merge(updates_to_versions(updates), delete_where=F.col("withdrawn"))

    def apply_by_batch(self, updates: DataFrame) -> None:
        """Apply each unprocessed batch in full, then record it in the ``batches`` table.

        A batch is identified by its number and a digest of its update numbers, so one that is redelivered with
        additional updates is applied again. The number of scans of ``updates`` is independent of the batch count.
        """
        digest = F.bit_xor(F.xxhash64("update_no")).alias("digest")
        incoming = (
            updates.select("batch_no", "update_no")
            .distinct()
            .groupBy("batch_no")
            .agg(digest)
        )
        pending = Lookup(
            (
                incoming.subtract(self.batches.read())
                if self.batches.exists()
                else incoming
            ),
            "batch_no",
        )
        if not pending.table.isEmpty():
            self.apply(pending.join(updates, "left_semi").select(*updates.columns))
            self.batches.append(pending.table)

    def read(self, keys: Lookup | None = None) -> DataFrame:
        """Return the current bars, optionally filtered to ``keys``. ``update_no`` is the source update, if any."""
        bars = self._bars.read() if keys is None else self._bars.read_matching(keys)
        return bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "update_no")


class FeatureStore:
    """A stored panel and its feature table, refreshed together. Each study requires its own directory."""

    def __init__(
        self, spark: SparkSession, base_dir: str, study: StudyFilter = DEFAULT_STUDY
    ):
        self.panel = PricePanel(spark, f"{base_dir}/panel")
        self.features = KeyedTable(
            spark,
            f"{base_dir}/features",
            BAR_KEY,
            bucket=hash_bucket_expr(spark, "ticker"),
        )
        self._study = study

    def start(self, bars: DataFrame) -> None:
        """Write the initial panel and its features if they do not already exist."""
        self.panel.start(bars)
        if not self.features.exists():
            self.features.create(self._features_of(self.panel.read()))

    @scratch_scope()
    def refresh(self, updates: DataFrame) -> None:
        """Apply ``updates``, recompute features for the affected tickers, and merge the changed rows.

        Both merges are idempotent, so an interrupted refresh can be completed by retrying the same call.
        """
        self.panel.apply(updates)
        affected_tickers = Lookup(
            updates.filter(has_bar_key()).select("ticker").distinct(), "ticker"
        )
        recomputed = self._features_of(materialize(self.panel.read(affected_tickers)))
        self.features.replace_part(
            lambda: self.features.read_matching(affected_tickers), recomputed
        )

    def _features_of(self, panel: DataFrame) -> DataFrame:
        return price_features(panel, self._study, tiebreak=()).drop("bar_epoch")


class BarHistory:
    """Every version of each bar with its validity interval (SCD Type 2).

    Version 0 is the original bar and has a null ``valid_from``. ``valid_to`` is exclusive, and null for the
    current version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = KeyedTable(
            spark,
            path,
            [*BAR_KEY, "version_no"],
            bucket=hash_bucket_expr(spark, "ticker"),
        )

    def start(self, bars: DataFrame) -> None:
        """Write version 0 of every bar if the table does not already exist."""
        if not self._versions.exists():
            _store_initial_versions(
                bars,
                self._versions,
                version_no=F.lit(0),
                valid_to=F.lit(None).cast("timestamp"),
            )

    @scratch_scope()
    def record(self, updates: DataFrame) -> None:
        """Merge ``updates`` into the history in version order, renumbering only the affected bars."""
        incoming = updates_to_versions(updates)
        affected_keys = Lookup(incoming.select(*BAR_KEY).distinct(), *BAR_KEY)
        existing = self._versions.read_matching(affected_keys).select(*incoming.columns)
        is_update = F.col("update_no").isNotNull().cast("int")
        versions = materialize(
            existing.unionByName(incoming).distinct().withColumn("is_update", is_update)
        )

        series = OrderedSeries.measure(versions, BAR_KEY, ["is_update", *VERSION_ORDER])
        numbered = series.accumulate(
            versions, version_no=so_far("sum", F.col("is_update"))
        )
        scd_columns = {
            "version_no": F.col("version_no").cast("int"),
            "valid_to": F.lead("issued_at").over(series.window),
        }
        self._versions.merge(
            series.compute(
                numbered, lambda df: df.withColumns(scd_columns), lookahead(1)
            ).drop("is_update")
        )

    def read(self) -> DataFrame:
        valid_from = F.col("issued_at").alias("valid_from")
        return self._versions.read().select(
            *BAR_KEY,
            "version_no",
            valid_from,
            "valid_to",
            *BAR_VALUE_COLUMNS,
            "withdrawn",
        )

    def known_at(self, as_of: Column) -> DataFrame:
        """Return a point-in-time snapshot at ``as_of``, excluding later corrections to avoid look-ahead bias."""
        is_effective = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
        not_expired = F.col("valid_to").isNull() | (as_of < F.col("valid_to"))
        return (
            self.read()
            .filter(is_effective & not_expired & ~F.col("withdrawn"))
            .drop("valid_to", "withdrawn")
        )
