"""The model registry: training queue, models, forecasts and run history.

All tables are append-only. A configuration is pending until a completion record is appended for it,
so the status change is atomic and rewrites no data.
"""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.functions.clock import timestamp_literal
from candlewick.functions.columns import all_not_null, alias_columns
from candlewick.functions.options import (
    IDENTIFIER_SEPARATOR,
    make_identifier,
    default_options,
)
from candlewick.operators.catalog import filter_pending_configs
from candlewick.operators.joins import cache_join_side, union_by_name
from candlewick.operators.logs import with_notification
from candlewick.operators.ordering import with_sequential_ids
from candlewick.sources.scratch import materialize
from candlewick.sources.store import COMPACTION_INTERVAL, Table
from candlewick.sources.tables import SCHEMAS

# These extend the public schemas with lineage columns, which make reruns idempotent.
_CONFIGS_SCHEMA = (
    f"{SCHEMAS['train_ops']}, given_id bigint, source string, source_id bigint"
)
_MODELS_SCHEMA = (
    f"{SCHEMAS['models']}, run string, config_id bigint, started_at timestamp_ntz, candles int,"
    " iterations_run int, initial_error double, final_error double, given_id bigint"
)
_FORECASTS_SCHEMA = f"{SCHEMAS['guesses']}, given_id bigint, run string, config_id bigint, model_id bigint"
_COMPLETIONS_SCHEMA = (
    "config_id bigint, symbol string, status string, failure string, model_id bigint,"
    " started_at timestamp_ntz, finished_at timestamp_ntz, runtime_ms bigint,"
    " identifier string, recipient string, notice string"
)
_REJECTED_SCHEMA = "source string, source_id bigint, submitted_at timestamp_ntz, submitted string, reason string"
_ID_COLUMNS = {"train_ops": "config_id", "models": "model_id", "guesses": "guess_id"}


class Registry:
    """The model registry's tables, stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name: str, schema: str) -> Table:
            return Table(
                spark,
                posixpath.join(root, name),
                schema,
                fold_every=COMPACTION_INTERVAL,
            )

        self.configs = make_table("train_ops", _CONFIGS_SCHEMA)
        self.models = make_table("models", _MODELS_SCHEMA)
        self.guesses = make_table("guesses", _FORECASTS_SCHEMA)
        self.completions = make_table("completions", _COMPLETIONS_SCHEMA)
        self.rejected = make_table("rejected", _REJECTED_SCHEMA)

    def _public_tables(self) -> dict[str, Table]:
        return {
            "train_ops": self.configs,
            "models": self.models,
            "guesses": self.guesses,
        }

    def create(self, **dataframes: DataFrame) -> None:
        """Create or replace all tables, then load any ``train_ops``, ``models`` and ``guesses``."""
        for table in (*self._public_tables().values(), self.completions, self.rejected):
            table.clear()
        self.start_from(**dataframes)

    def start_from(self, **dataframes: DataFrame) -> None:
        """Load ``train_ops``, ``models`` and ``guesses`` rows, skipping previously loaded ids.

        A row keeps its id unless it collides with one the registry has already assigned.
        """
        for name, incoming in dataframes.items():
            table = self._public_tables()[name]
            id_column = _ID_COLUMNS[name]
            incoming = incoming.withColumn("given_id", F.col(id_column))
            existing = table.read()
            if not existing.inputFiles():
                table.append(incoming)
                continue
            new_rows = materialize(incoming.join(existing, "given_id", "left_anti"))
            if not new_rows.isEmpty():
                conflicts = new_rows.join(existing, id_column, "left_semi")
                rekeyed = with_sequential_ids(
                    conflicts,
                    id_column,
                    ["given_id"],
                    union_by_name([existing, new_rows]),
                )
                table.append(
                    union_by_name(
                        [new_rows.join(existing, id_column, "left_anti"), rekeyed]
                    )
                )

    def queue(self) -> DataFrame:
        """Return all configurations, flagged ``train`` if pending or ``done`` if completed here."""
        completed = self.completions.read().select(
            "config_id", F.lit(True).alias("done")
        )
        is_done = F.col("done").isNotNull()
        joined = self.configs.read().join(completed, "config_id", "left")
        return joined.withColumns({"train": F.col("train") & ~is_done, "done": is_done})

    def view(self, name: str) -> DataFrame:
        """Return the current ``train_ops``, ``models`` or ``guesses`` with the public schema."""
        df = self.queue() if name == "train_ops" else self._public_tables()[name].read()
        return df.select(*StructType.fromDDL(SCHEMAS[name]).names)

    def register_views(self) -> None:
        """Register ``train_ops``, ``models`` and ``guesses`` as temp views."""
        for name in _ID_COLUMNS:
            self.view(name).createOrReplaceTempView(name)

    def enqueue(
        self, submissions: DataFrame, source: str, own_identifiers: bool = False
    ) -> None:
        """Enqueue valid submissions in arrival order and store rejected ones with their reason.

        Submissions are keyed by ``source`` and ``source_id`` and are processed only once. With
        ``own_identifiers``, an identifier's numeric suffix is rehashed until it is unique.
        """
        seen_ids = self.submissions(source).select("source_id")
        new_rows = submissions.join(seen_ids, "source_id", "left_anti").withColumn(
            "source", F.lit(source)
        )
        new_rows = materialize(new_rows)
        self.rejected.append(new_rows.filter(all_not_null("reason")))
        accepted = new_rows.filter("reason IS NULL").select(
            "source",
            "source_id",
            F.col("submitted_at").alias("created_at"),
            "symbol",
            "ops",
        )
        if own_identifiers:
            accepted = self._with_own_identifiers(accepted)
        self._append_waiting(accepted, order=["created_at", "source_id"])

    def _with_own_identifiers(self, configs: DataFrame) -> DataFrame:
        identifier = F.col("ops.identifier")
        existing = [
            table.read().select(identifier) for table in (self.configs, self.models)
        ]
        while True:
            grouped = union_by_name(
                [*existing, configs.select(identifier, "source_id")]
            ).groupBy("identifier")
            counts = grouped.agg(
                *alias_columns(uses=F.count("*"), new=F.count("source_id"))
            )
            collisions = counts.filter("uses > 1 AND new > 0").select(
                F.col("identifier").alias("taken")
            )
            collisions = cache_join_side(collisions.filter(all_not_null("taken")))
            if collisions.isEmpty():
                return configs
            base_name = F.regexp_replace(
                identifier, rf"{IDENTIFIER_SEPARATOR}[0-9]+\z", ""
            )
            rehashed = make_identifier(base_name, F.xxhash64("source_id", identifier))
            resolved = F.when(all_not_null("taken"), rehashed).otherwise(identifier)
            flagged = configs.join(collisions, identifier == F.col("taken"), "left")
            renamed = flagged.withColumn(
                "ops", F.col("ops").withField("identifier", resolved)
            )
            configs = materialize(renamed.drop("taken"))

    def submissions(self, source: str) -> DataFrame:
        """Return each submission from a source with its ``status`` and configuration, if any."""
        queued = self.configs.read().withColumn("status", F.lit("queued"))
        rejected = self.rejected.read().withColumn("status", F.lit("rejected"))
        return union_by_name([queued, rejected]).filter(F.col("source") == source)

    def enqueue_starters(self, symbols: DataFrame, as_of: datetime) -> None:
        """Enqueue the default configuration for each symbol that has not been seeded with it."""
        seeded = self.configs.read().filter(F.col("source") == "starter")
        new_symbols = (
            symbols.select("symbol").distinct().join(seeded, "symbol", "left_anti")
        )
        columns = alias_columns(
            source=F.lit("starter"),
            created_at=timestamp_literal(as_of),
            ops=default_options(),
        )
        self._append_waiting(new_symbols.select("symbol", *columns), order=["symbol"])

    def _append_waiting(self, configs: DataFrame, order: list[str]) -> None:
        with_ids = with_sequential_ids(configs, "config_id", order, self.configs.read())
        self.configs.append(with_ids.withColumn("train", F.lit(True)))

    def complete(self, outcomes: DataFrame) -> None:
        """Mark configurations as completed, storing a notification for each that did not fail."""
        completions = with_notification(outcomes)
        notification = F.when(F.col("status") != "failed", F.col("notice"))
        self.completions.append(completions.withColumn("notice", notification))

    def mark_finished(self, runs: DataFrame) -> None:
        """Complete every pending configuration that has a finished run from an external trainer."""
        finished_runs = (
            runs.filter(all_not_null("finished_at"))
            .groupBy("config_id")
            .agg(F.min(F.struct("finished_at", "started_at")).alias("run"))
            .select("config_id", "run.*", F.lit("trained").alias("status"))
        )
        self.complete(
            filter_pending_configs(self.queue()).join(finished_runs, "config_id")
        )

    def save_models(self, fits: DataFrame, run: str, per: str) -> None:
        """Append fitted models with new ids, skipping ``per`` keys already saved for ``run``."""
        _append_idempotent(
            self.models, "model_id", fits.filter(all_not_null("model")), run, per
        )

    def save_forecasts(self, forecasts: DataFrame, run: str, per: str) -> None:
        """Append forecasts with new ids, skipping ``per`` keys already saved for ``run``."""
        _append_idempotent(self.guesses, "guess_id", forecasts, run, per)


def _append_idempotent(
    table: Table, id_column: str, df: DataFrame, run: str, per: str
) -> None:
    existing = table.read()
    new_keys = df.select(per).join(
        existing.filter(F.col("run") == run), per, "left_anti"
    )
    ids = with_sequential_ids(new_keys, id_column, [per], existing)
    table.append(df.join(ids, per).withColumn("run", F.lit(run)))
