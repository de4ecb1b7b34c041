"""Streaming forecast scoring, including forecasts saved while the job is running."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.clock import (
    bucket_ms,
    to_date,
    timestamp_to_ms,
    ms_to_timestamp,
)
from candlewick.functions.columns import (
    all_not_null,
    alias_columns,
    collect_sorted_structs,
)
from candlewick.jobs.registry import Registry
from candlewick.operators import bars, catalog, forecasting, scoring, training
from candlewick.operators.forecasting import CONTEXT_CANDLES, HORIZON
from candlewick.operators.joins import (
    cache_join_side,
    spread,
    salted_join,
    union_by_name,
)
from candlewick.operators.messages import PRICED_FIELDS, filter_priced_ticks
from candlewick.operators.scoring import MINUTE_JOIN_KEYS
from candlewick.sources.scratch import materialize
from candlewick.sources.store import COMPACTION_INTERVAL, KeyedTable, Table
from candlewick.sources.tables import STEPS_TYPE
from candlewick.streaming.base import StreamJob
from candlewick.streaming.candles import BarTable

_KEY_COLUMNS = ["source", "id"]
_FORECAST_SCHEMA = f"source string, id bigint, symbol string, steps {STEPS_TYPE}"
_SCORE_SCHEMA = "source string, id bigint, symbol string, matched int, mae double, last_minute timestamp_ntz"


class ScoreStore:
    """Stores forecasts, closing prices and scores. Late trades update all affected scores.

    Closing prices and a copy of each forecast are partitioned by date, so a batch reads only the
    affected partitions and scores only forecasts that are new or cover an updated minute.
    """

    _MEASURES = ("last", "first_loaded_at")

    def __init__(self, spark: SparkSession, root: str):
        def table_path(name: str) -> str:
            return posixpath.join(root, name)

        self.minutes = BarTable(spark, table_path("closes"), self._MEASURES)
        self.forecasts = Table(
            spark,
            table_path("forecasts"),
            _FORECAST_SCHEMA,
            fold_every=COMPACTION_INTERVAL,
        )
        self.by_date = Table(
            spark,
            table_path("by_date"),
            f"{_FORECAST_SCHEMA}, date date",
            ["date"],
            fold_every=COMPACTION_INTERVAL,
        )
        self.scores = KeyedTable(
            spark, table_path("scores"), _SCORE_SCHEMA, _KEY_COLUMNS
        )

    def absorb(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Merge the ticks into the stored closing prices and return the updated minutes."""
        new_bars = bars.build_bars(ticks, "minute", self._MEASURES).withColumn(
            "grain", F.lit("minute")
        )
        return self.minutes.absorb(new_bars, batch_id)

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per ``source`` and ``id`` with no forecast stored before this batch."""
        return df.join(
            self.forecasts.read(before=batch_id), _KEY_COLUMNS, "left_anti"
        ).dropDuplicates(_KEY_COLUMNS)

    def score(
        self, new_forecasts: DataFrame, updated_minutes: DataFrame, batch_id: int
    ) -> None:
        """Store and score new forecasts, and rescore existing ones that cover updated minutes."""
        new_forecasts = materialize(
            new_forecasts.select(*_KEY_COLUMNS, "symbol", "steps")
        )
        self.forecasts.append(new_forecasts, batch_id)
        dates = F.explode(
            F.array_distinct(F.transform(F.array_compact("steps.t"), to_date))
        )
        self.by_date.append(
            new_forecasts.withColumn("date", dates).hint("rebalance", "date"), batch_id
        )

        candidates = self.by_date.read_partitions_of(
            updated_minutes, before=batch_id
        ).drop("date")
        affected_keys = (
            self._steps(candidates)
            .join(updated_minutes, MINUTE_JOIN_KEYS, "left_semi")
            .select(*_KEY_COLUMNS)
        )
        to_rescore = candidates.join(
            affected_keys.distinct(), _KEY_COLUMNS, "left_semi"
        ).dropDuplicates(_KEY_COLUMNS)
        steps = materialize(self._steps(to_rescore.unionByName(new_forecasts)))
        lookup_keys = alias_columns(
            grain=F.lit("minute"), date=to_date(F.col("start_ms"))
        )
        closes = self.minutes.table.lookup(
            steps.select(*MINUTE_JOIN_KEYS, *lookup_keys).distinct(), batch_id + 1
        )
        actuals = closes.select(
            *MINUTE_JOIN_KEYS, F.col("last.price").alias("actual_close")
        )
        metrics = alias_columns(
            matched=F.count("*").cast("int"),
            mae=F.avg(scoring.close_error()),
            last_minute=ms_to_timestamp(F.max("start_ms")),
        )
        matched = salted_join(steps, actuals, MINUTE_JOIN_KEYS, salt=_KEY_COLUMNS)
        self.scores.upsert(
            matched.groupBy(*_KEY_COLUMNS, "symbol").agg(*metrics), batch_id
        )

    @staticmethod
    def _steps(forecasts: DataFrame) -> DataFrame:
        steps = forecasts.select(*_KEY_COLUMNS, "symbol", F.inline("steps"))
        minute = bucket_ms(F.col("t"), "minute").alias("start_ms")
        return steps.filter(all_not_null("t", "close")).select(
            *_KEY_COLUMNS, "symbol", minute, "close"
        )


class LiveForecastError(StreamJob):
    """Scores forecasts against incoming ticks, calling ``read_guesses`` on every micro-batch."""

    def __init__(
        self, spark: SparkSession, output: str, read_guesses: Callable[[], DataFrame]
    ):
        super().__init__(spark, output)
        self.read_guesses = read_guesses
        self.board = ScoreStore(spark, output)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_priced_ticks(stream).select(*PRICED_FIELDS, "loaded_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_forecasts = self.board.unseen(
            _to_guess_events(self.read_guesses()), batch_id
        )
        self.board.score(new_forecasts, self.board.absorb(batch_df, batch_id), batch_id)

    def read(self) -> DataFrame:
        return (
            self.board.scores.read().drop("source").withColumnRenamed("id", "guess_id")
        )


def _to_guess_events(guesses: DataFrame) -> DataFrame:
    event_columns = alias_columns(
        source=F.lit("guess"), id=F.col("guess_id"), at=F.col("created_at")
    )
    return guesses.select(*event_columns, "symbol", "steps")


def union_event_streams(
    ticks: DataFrame, models: DataFrame, guesses: DataFrame
) -> DataFrame:
    """Union three streams, or three tables, into events with their arrival time in ``at``."""
    trade_columns = alias_columns(source=F.lit("trade"), at=F.col("loaded_at"))
    model_columns = alias_columns(
        source=F.lit("model"), id=F.col("model_id"), at=F.col("created_at")
    )
    trades = filter_priced_ticks(ticks).select(*trade_columns, *PRICED_FIELDS)
    return union_by_name(
        [
            trades,
            models.select(*model_columns, "symbol", "model", "ops"),
            _to_guess_events(guesses),
        ]
    )


class LiveRegistryScoring(StreamJob):
    """Runs each model from ``union_event_streams`` and scores both its forecast and the guesses.

    Model inputs are point-in-time correct. Partial bars are stored with their arrival times, so a
    model sees its symbol's latest candles as of when it was saved, however late it reaches the job.
    Trades loaded before a model must reach the job no later than the model does.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.board = ScoreStore(spark, output)
        schema = f"{bars.bar_schema(bars.CANDLE_MEASURES)}, at timestamp_ntz, date date"
        self.pieces = Table(
            spark, self.path("pieces"), schema, ["date"], fold_every=COMPACTION_INTERVAL
        )

    def follow(
        self, ticks: DataFrame, registry: Registry, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a tick stream and on all existing and future registry entries."""
        events = union_event_streams(
            ticks, registry.models.stream(), registry.guesses.stream()
        )
        return self.start(events, trigger_interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ticks = batch_df.filter("source = 'trade'").withColumn("loaded_at", F.col("at"))
        partial_bars = bars.build_partial_bars(
            ticks, "minute", bars.CANDLE_MEASURES, by=["at"]
        )
        self.pieces.append(
            partial_bars.withColumn("date", to_date(F.col("start_ms"))), batch_id
        )
        updated_minutes = self.board.absorb(ticks, batch_id)

        new_events = materialize(
            self.board.unseen(batch_df.filter("source != 'trade'"), batch_id)
        )
        models = materialize(
            catalog.filter_valid_models(new_events.filter("source = 'model'"))
        )
        forecasts = [new_events.filter("source = 'guess'")]
        if not models.isEmpty():
            model_inputs = spread(models.join(self._contexts(models), "id"), "id")
            predictions = forecasting.predict(
                F.col("model"), F.col("ops.norm"), F.col("prices"), HORIZON
            )
            steps = forecasting.to_forecast_steps(
                predictions, timestamp_to_ms(F.col("at"))
            )
            forecasts.append(model_inputs.withColumn("steps", steps))
        self.board.score(union_by_name(forecasts), updated_minutes, batch_id)

    def _newest_minutes(self, models: DataFrame) -> DataFrame:
        """Return, for each model, the latest minutes with a trade loaded by the time it was saved.

        Models are joined to one row per day, and only the required days are exploded.
        """
        symbols = cache_join_side(models.select("symbol").distinct())
        minutes = self.board.minutes.read().join(symbols, "symbol", "left_semi")
        days = minutes.groupBy("symbol", "date").agg(
            collect_sorted_structs(
                "start_ms", "first_loaded_at", ascending=False
            ).alias("minutes"),
            F.min("first_loaded_at").alias("begun_at"),
        )
        loaded_minutes = F.filter(
            "minutes", lambda minute: minute["first_loaded_at"] <= F.col("at")
        )
        newest_first = Window.partitionBy("id").orderBy(F.desc("date"))
        candles_needed = (
            CONTEXT_CANDLES
            - F.sum(F.size("known")).over(newest_first)
            + F.size("known")
        )
        return (
            salted_join(
                models.select("id", "symbol", "at"), days, ["symbol"], salt=["id"]
            )
            .filter("begun_at <= at")
            .withColumn(
                "known", F.slice(loaded_minutes["start_ms"], 1, CONTEXT_CANDLES)
            )
            .withColumn("lacking", candles_needed.cast("int"))
            .filter("lacking > 0")
            .withColumn("start_ms", F.explode(F.slice("known", 1, F.col("lacking"))))
            .select("id", "at", "date", *MINUTE_JOIN_KEYS)
        )

    def _contexts(self, models: DataFrame) -> DataFrame:
        """Return each model's input ``prices`` via an as-of join on each minute's partial bars."""
        context_minutes = materialize(self._newest_minutes(models))
        minute_keys = cache_join_side(
            context_minutes.select(*MINUTE_JOIN_KEYS).distinct()
        )
        partial_bars = self.pieces.read_partitions_of(context_minutes).join(
            minute_keys, MINUTE_JOIN_KEYS, "left_semi"
        )
        as_of_window = Window.partitionBy(*MINUTE_JOIN_KEYS).orderBy("at")
        agg_funcs = {"first": F.min, "last": F.max, "high": F.max, "low": F.min}
        running_aggs = {
            name: agg_func(name).over(as_of_window)
            for name, agg_func in agg_funcs.items()
        }
        candles = (
            union_by_name([partial_bars, context_minutes])
            .withColumns(running_aggs)
            .filter(all_not_null("id"))
        )
        return candles.groupBy("id").agg(training.collect_prices(*bars.candle_prices()))

    def read(self) -> DataFrame:
        forecasts = self.board.forecasts.read()
        scores = self.board.scores.read()
        scored = forecasts.join(scores, [*_KEY_COLUMNS, "symbol"], "left")
        output_columns = alias_columns(
            closes=F.coalesce("steps.close", F.array()),
            matched=F.coalesce("matched", F.lit(0)),
        )
        return scored.select(*_KEY_COLUMNS, "symbol", *output_columns, "mae")
