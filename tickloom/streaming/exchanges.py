"""Streaming job that maintains each exchange group's ordered list of codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.grouping import page_number
from tickloom.operators.keyed import join_null_safe
from tickloom.plans.exchanges.lists import collect_code_pages, concat_code_pages
from tickloom.sources.store import KeyedTable
from tickloom.sources.tables import TABLES
from tickloom.streaming.job import StreamJob


class PagedGroupLists(StreamJob):
    """Store each group's code list in bounded-size pages, rewriting only the pages affected by a batch.

    The cost of an append is independent of list length, and late-arriving pairs are inserted in ``pos`` order.
    """

    input_table = "exchange_pairs"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pages = KeyedTable(spark, f"{folder}/pages", ["page_no", "exchange_group"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs = batch_df.select(*TABLES[self.input_table])
        if self.pages.exists():
            page_keys = pairs.select(
                "exchange_group", page_number(F.col("pos")).alias("page_no")
            ).distinct()
            # Most new pairs are appends, so this lower bound prunes nearly all stored pages from the scan.
            recent_pages = self.pages.read().filter(
                F.col("page_no") >= page_number(pairs.agg(F.min("pos")).scalar())
            )
            affected_pages = join_null_safe(
                recent_pages, page_keys, self.pages.keys, "left_semi"
            )
            entries = F.inline(F.arrays_zip("positions", "items")).alias(
                "pos", "exchange_code"
            )
            pairs = pairs.unionByName(affected_pages.select("exchange_group", entries))
        self.pages.merge(collect_code_pages(pairs.distinct()), batch_id)

    def read(self) -> DataFrame:
        return concat_code_pages(self.pages.read()).select(
            "first_pos", "exchange_group", "code_count", "codes"
        )
