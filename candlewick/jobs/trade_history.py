"""The deduplicated trade history table."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.clock import to_date
from candlewick.operators.messages import filter_priced_ticks
from candlewick.operators.quality import (
    deduplicate_ticks,
    build_id_bitmaps,
    drop_known_ticks,
)
from candlewick.sources.store import COMPACTION_INTERVAL, Table

_HISTORY_SCHEMA = (
    "symbol string, trade_id bigint, trade_ms bigint, price double, quantity double,"
    " loaded_at timestamp_ntz, source string, trade_date date"
)
_BITMAP_SCHEMA = "stretch bigint, symbol string, word bigint, bits bigint"

# A merge that touches more range keys than this is large enough to justify scanning all bitmaps.
_MAX_LISTED_RANGE_KEYS = 10_000


def _bitmap_range_key() -> Column:
    """Return the sort and data-skipping key shared by 1,024 consecutive bitmaps of a symbol."""
    return F.xxhash64("symbol", F.shiftright("word", 10)).alias("stretch")


class TradeHistory:
    """A trade table partitioned by trade date and unique on symbol and trade id.

    Each batch has a bitmap index of its trade ids, so a merge does not scan the stored trades.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _HISTORY_SCHEMA, partition_by=["trade_date"])
        self.ids = Table(
            spark,
            posixpath.join(path, "ids"),
            _BITMAP_SCHEMA,
            fold_every=COMPACTION_INTERVAL,
            sort_by=["stretch"],
        )

    def read(self) -> DataFrame:
        """Return the stored trades as ticks."""
        return self.table.read()

    def ids_around(self, ticks: DataFrame) -> DataFrame:
        """Return the stored bitmaps that could contain these ticks' ids.

        The lookup ignores trade date because duplicates of an id may have different dates.
        """
        bitmaps = self.ids.read()
        if not self.ids.next_batch():
            return bitmaps
        range_keys = (
            build_id_bitmaps(ticks)
            .select(_bitmap_range_key())
            .distinct()
            .take(_MAX_LISTED_RANGE_KEYS + 1)
        )
        if len(range_keys) > _MAX_LISTED_RANGE_KEYS:
            return bitmaps
        return bitmaps.filter(
            F.col("stretch").isin([row.stretch for row in range_keys])
        )

    def _index_last_batch(self) -> None:
        batch_id = self.table.next_batch() - 1
        if batch_id >= 0 and not self.ids.has_batch(batch_id):
            self.ids.append(
                build_id_bitmaps(self.table.read_batch(batch_id)).select(
                    _bitmap_range_key(), "*"
                ),
                batch_id,
            )

    def merge(self, ticks: DataFrame, source: str) -> None:
        """Insert priced trades that are not yet stored, however late, tagged with ``source``.

        The merge is insert-only and idempotent, so it is safe to rerun after an interruption.
        """
        self._index_last_batch()
        new_ticks = drop_known_ticks(
            deduplicate_ticks(filter_priced_ticks(ticks)), self.ids_around(ticks)
        )
        new_trades = new_ticks.withColumns(
            {"source": F.lit(source), "trade_date": to_date(F.col("trade_ms"))}
        )
        # Rebalance to avoid small files per date and to split skewed dates across tasks.
        self.table.append(new_trades.hint("rebalance", "trade_date"))
        self._index_last_batch()
