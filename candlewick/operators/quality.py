"""Market data quality checks: malformed files, duplicates, id gaps, ingest lag and throughput."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import (
    floor_ms,
    to_date,
    timestamp_to_micros,
    timestamp_to_ms,
    ms_to_timestamp,
)
from candlewick.functions.columns import all_not_null, alias_columns
from candlewick.operators import bars
from candlewick.operators.joins import MAX_BROADCAST_ROWS, cache_join_side
from candlewick.operators.messages import split_file_bodies, parse_payloads
from candlewick.operators.ordering import with_running_columns
from candlewick.sources.scratch import materialize

# A trade should be queryable after five minutes of buffering and two of loading.
EXPECTED_LAG_SECONDS = 420

# Quantile rank error is at most 1/accuracy. Distinct counts have about 0.8 percent error.
_TAIL_ACCURACY = 10_000
_MEDIAN_ACCURACY = 1_000
_SKETCH_BITS = 14


def audit_files(notifications: DataFrame) -> DataFrame:
    """Return each landed file's size, valid and rejected record counts, and trade time range.

    Repeated notifications for a file are identical, so each is parsed in its own partition and the
    totals are divided by the notification count. This avoids shuffling file bodies.
    """
    files = notifications.select(
        "file_name", "body", F.octet_length("body").alias("bytes")
    )
    payloads = parse_payloads(split_file_bodies(files), ["exact_ms"])
    is_record = (F.col("piece_no") > 0) & F.col("well_formed")
    notification_count = F.count_if(F.col("piece_no") == 0)
    trade_ms = F.when(is_record, F.col("exact_ms"))
    return payloads.groupBy("file_name").agg(
        *alias_columns(
            announcements=notification_count,
            body_bytes=F.max("bytes").cast("bigint"),
            records=(F.count_if(is_record) / notification_count).cast("bigint"),
            rejects=(
                F.count_if(~is_record & (F.col("payload") != "")) / notification_count
            ).cast("bigint"),
            first_trade_ms=F.min(trade_ms),
            last_trade_ms=F.max(trade_ms),
        )
    )


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the earliest-loaded row per symbol and trade id, with the row count in ``copies``.

    Ties are broken by trade time, price and quantity, nulls last. Partial aggregation collapses
    duplicates before the shuffle, whereas a ranking window would shuffle all of them.
    """
    value_columns = ("trade_ms", "price", "quantity")
    tiebreakers = [
        key for name in value_columns for key in (F.col(name).isNull(), F.col(name))
    ]
    return (
        ticks.filter(all_not_null("symbol", "trade_id"))
        .groupBy("trade_id", "symbol")
        .agg(
            F.min(F.struct("loaded_at", *tiebreakers)).alias("kept"),
            F.count("*").alias("copies"),
        )
        .select("symbol", "trade_id", "kept.*", "copies")
        .select("symbol", "trade_id", *value_columns, "loaded_at", "copies")
    )


def _id_bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(trade_id & 63))")


def _id_word_index() -> Column:
    return F.shiftright("trade_id", 6).alias("word")


def build_id_bitmaps(ticks: DataFrame) -> DataFrame:
    """Pack each symbol's trade ids into bitmaps: ``bits`` covers 64 ids from ``64 * word``.

    Ids are sequential, so this reduces shuffle volume about 64-fold and also removes duplicates.
    """
    return (
        ticks.filter(all_not_null("symbol", "trade_id"))
        .groupBy("symbol", _id_word_index())
        .agg(F.bit_or(_id_bit_mask()).alias("bits"))
    )


def _is_id_in_bitmap(bitmap: Column) -> Column:
    """Return whether the row's trade id is set in ``bitmap``, which must cover the id's word."""
    return F.bit_get(bitmap, F.col("trade_id").bitwiseAND(63).cast("int")).eqNullSafe(1)


def deduplicate_stored_ticks(ticks: DataFrame) -> DataFrame:
    """Apply ``deduplicate_ticks`` to a stored table, ranking only ids that may have duplicates.

    Bitmaps identify those ids: an id that occurs twice cancels out under XOR, and the row count
    shows whether a word has further duplicates. All other trades skip the sort and shuffle, unless
    there are too many duplicate bitmaps to broadcast.
    """
    keyed_ticks = ticks.filter(all_not_null("symbol", "trade_id")).select(
        "*", _id_word_index()
    )
    bits = F.bit_or(_id_bit_mask())
    even_count_bits = bits.bitwiseXOR(F.bit_xor(_id_bit_mask()))
    has_only_pairs = F.count("*") == F.bit_count(bits) + F.bit_count(even_count_bits)
    candidate_bits = (
        F.when(has_only_pairs, even_count_bits).otherwise(bits).alias("suspects")
    )
    duplicate_bitmaps = materialize(
        keyed_ticks.groupBy("symbol", "word")
        .agg(candidate_bits)
        .filter("suspects != 0")
    )
    if duplicate_bitmaps.count() > MAX_BROADCAST_ROWS:
        return deduplicate_ticks(ticks)
    joined = keyed_ticks.join(
        F.broadcast(duplicate_bitmaps), ["symbol", "word"], "left"
    )
    is_candidate = _is_id_in_bitmap(F.col("suspects"))
    deduplicated = deduplicate_ticks(joined.filter(is_candidate))
    unique_ticks = joined.filter(~is_candidate).withColumn(
        "copies", F.lit(1).cast("bigint")
    )
    return deduplicated.union(unique_ticks.select(*deduplicated.columns))


def drop_known_ticks(ticks: DataFrame, known_bitmaps: DataFrame) -> DataFrame:
    """Drop ticks whose symbol and trade id are already set in ``known_bitmaps``."""
    merged_bitmaps = known_bitmaps.groupBy("symbol", "word").agg(
        F.bit_or("bits").alias("bits")
    )
    joined = ticks.select("*", _id_word_index()).join(
        merged_bitmaps, ["symbol", "word"], "left"
    )
    return joined.filter(~_is_id_in_bitmap(F.col("bits"))).select(*ticks.columns)


def _build_boundary_bitmaps(ticks: DataFrame) -> DataFrame:
    """Build bitmaps of the ids that may border a gap and of those with a known predecessor."""
    word_window = Window.partitionBy("symbol", F.shiftright("word", 16)).orderBy("word")
    bits, word = F.col("bits"), F.col("word")

    def adjacent_bits(offset: int) -> Column:
        is_adjacent = F.lag(word, offset).over(word_window) == word - offset
        return F.when(is_adjacent, F.lag(bits, offset).over(word_window)).otherwise(0)

    has_previous = F.shiftleft(bits, 1).bitwiseOR(
        F.shiftrightunsigned(adjacent_bits(1), 63)
    )
    has_next = F.shiftrightunsigned(bits, 1).bitwiseOR(
        F.shiftleft(adjacent_bits(-1), 63)
    )
    boundary_bits = bits.bitwiseAND(F.bitwise_not(has_previous.bitwiseAND(has_next)))
    bitmaps = build_id_bitmaps(ticks).select(
        "symbol", word, *alias_columns(borders=boundary_bits, lower=has_previous)
    )
    return bitmaps.filter("borders != 0")


def find_id_gaps(ticks: DataFrame) -> DataFrame:
    """Find each symbol's missing trade id ranges, with the trade times on either side.

    Bitmaps rule out ids that have both neighbours. Only the remaining ids can border a gap, so only
    those are aggregated and sorted. Trades are filtered without a shuffle, unless there are too
    many boundary bitmaps to broadcast.
    """
    boundaries = (
        ticks.select("symbol", "trade_id", "trade_ms", _id_word_index())
        .join(cache_join_side(_build_boundary_bitmaps(ticks)), ["symbol", "word"])
        .filter(_is_id_in_bitmap(F.col("borders")))
        .groupBy(
            "trade_id", "symbol", _is_id_in_bitmap(F.col("lower")).alias("has_lower")
        )
        .agg(F.min("trade_ms").alias("after_ms"), F.max("trade_ms").alias("latest_ms"))
    )
    with_previous = with_running_columns(
        boundaries,
        ["symbol"],
        ["trade_id"],
        previous={"before_id": F.col("trade_id"), "before_ms": F.col("latest_ms")},
    )
    before_id = F.col("before_id")
    after_id = F.col("trade_id")
    return with_previous.filter(
        ~F.col("has_lower") & (after_id > before_id + 1)
    ).select(
        "symbol",
        *alias_columns(
            first_missing=before_id + 1,
            last_missing=after_id - 1,
            missing=after_id - before_id - 1,
        ),
        "before_ms",
        "after_ms",
    )


def compute_ingest_lag(ticks: DataFrame) -> DataFrame:
    """Compute trade-to-load lag in seconds and the number of ``late`` rows per load hour."""
    loaded_micros = F.col("loaded_micros")
    lag = F.col("lag")
    return (
        ticks.filter(all_not_null("trade_ms"))
        .withColumn("loaded_micros", timestamp_to_micros(F.col("loaded_at")))
        .withColumn("lag", (loaded_micros - F.col("trade_ms") * 1000) / 1e6)
        .groupBy(
            floor_ms(F.call_function("div", loaded_micros, F.lit(1000)), "hour").alias(
                "load_hour"
            )
        )
        .agg(
            *alias_columns(
                deliveries=F.count("*"),
                min_lag=F.min(lag),
                mean_lag=F.avg(lag),
                max_lag=F.max(lag),
                late=F.count_if(lag > EXPECTED_LAG_SECONDS),
            )
        )
        .withColumn("load_hour", ms_to_timestamp(F.col("load_hour")))
    )


def _approx_quantiles(value: Column, **probabilities: float) -> list[Column]:
    """Return named approximate quantile columns computed from a single sketch."""
    estimates = F.percentile_approx(value, list(probabilities.values()), _TAIL_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def compute_ingest_lag_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 trade-to-load lag per load date."""
    lag_ms = timestamp_to_ms(F.col("loaded_at")) - F.col("trade_ms")
    quantiles = _approx_quantiles(lag_ms, p50_ms=0.5, p90_ms=0.9, p99_ms=0.99)
    return (
        ticks.filter(all_not_null("trade_ms"))
        .groupBy(F.col("loaded_at").cast("date").alias("load_date"))
        .agg(F.count("*").alias("deliveries"), *quantiles)
    )


def compute_trade_rate_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's mean, peak and quantile trades per second, excluding idle seconds."""
    rate = F.col("trades")
    second_bars = bars.build_bars(
        bars.filter_with_symbol_and_time(ticks), "second", ["trades"]
    )
    return second_bars.groupBy("symbol").agg(
        *alias_columns(
            active_seconds=F.count("*"), mean_rate=F.avg(rate), peak_rate=F.max(rate)
        ),
        *_approx_quantiles(rate, p50_rate=0.5, p95_rate=0.95, p99_rate=0.99),
    )


def compute_approx_daily_stats(ticks: DataFrame) -> DataFrame:
    """Estimate distinct trades, buy and sell orders, and the median price per symbol and day."""

    def approx_distinct(column_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column_name, _SKETCH_BITS))

    trade_date = to_date(F.col("trade_ms")).alias("trade_date")
    return (
        bars.filter_with_symbol_and_time(ticks)
        .groupBy("symbol", trade_date)
        .agg(
            *alias_columns(
                deliveries=F.count("*"),
                distinct_trades=approx_distinct("trade_id"),
                buy_orders=approx_distinct("buyer_order_id"),
                sell_orders=approx_distinct("seller_order_id"),
                median_price=F.percentile_approx("price", 0.5, _MEDIAN_ACCURACY),
            )
        )
    )
