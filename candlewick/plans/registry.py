"""Plans for the training queue and the model catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import array_size_or_zero, alias_columns
from candlewick.jobs.registry import Registry
from candlewick.operators import catalog, logs, submissions
from candlewick.operators.joins import union_by_name
from candlewick.plans.defaults import AS_OF, open_registry
from candlewick.sources.scratch import new_scratch_path
from candlewick.sources.tables import read_table, read_tables


def create_registry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create or replace the registry, enqueue a starter config per symbol, and summarize tables."""
    configs, models, forecasts = read_tables(
        spark, data_dir, "train_ops", "models", "guesses"
    )
    registry = Registry(spark, output or new_scratch_path(spark, "registry"))
    registry.create(train_ops=configs, models=models, guesses=forecasts)
    registry.enqueue_starters(configs, as_of)
    registry.register_views()

    def summarize_table(name: str, array_col: str) -> DataFrame:
        pending_count = (
            F.count_if("train") if name == "train_ops" else F.lit(None).cast("bigint")
        )
        aggregates = alias_columns(
            row_count=F.count("*"),
            newest=F.max("created_at"),
            pending=pending_count,
            list_items=F.sum(array_size_or_zero(array_col)),
        )
        return (
            spark.table(name)
            .groupBy(F.lit(name).alias("table_name"), "symbol")
            .agg(*aggregates)
        )

    array_cols = {
        "train_ops": "ops.hidden_layers",
        "models": "error_log",
        "guesses": "steps",
    }
    return union_by_name(
        summarize_table(name, array_col) for name, array_col in array_cols.items()
    )


def _enqueue(
    registry: Registry, parsed: DataFrame, source: str, id_column: str
) -> DataFrame:
    registry.enqueue(parsed, source)
    return registry.submissions(source).select(
        F.col("source_id").alias(id_column), "status", "config_id", "symbol", "ops.*"
    )


def enqueue_configs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enqueue valid new-model form submissions and return the status of every submission."""
    parsed = submissions.parse_requests(read_table(spark, data_dir, "config_requests"))
    registry = open_registry(spark, data_dir, output, "train_ops")
    return _enqueue(registry, parsed, "form", "request_id")


def enqueue_option_texts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enqueue valid hand-written option documents and return the status of every document."""
    parsed = submissions.parse_option_texts(read_table(spark, data_dir, "option_texts"))
    registry = open_registry(spark, data_dir, output, "train_ops")
    return _enqueue(registry, parsed, "document", "text_id")


def mark_trained(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mark configurations with a finished run as trained and return the stored queue."""
    registry = open_registry(spark, data_dir, output, "train_ops")
    registry.mark_finished(read_table(spark, data_dir, "train_runs"))
    queue = registry.queue().withColumnRenamed("done", "changed")
    return queue.select(
        "config_id", "created_at", "symbol", "ops.identifier", "train", "changed"
    )


def config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every configuration ever enqueued, ranked from newest to oldest."""
    return catalog.get_config_history(read_table(spark, data_dir, "train_ops"))


def config_by_id(spark: SparkSession, data_dir: str, config_id: int = 22) -> DataFrame:
    """Return the configuration with the given ID."""
    return catalog.config_by_id(read_table(spark, data_dir, "train_ops"), config_id)


def next_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next pending configuration for each symbol, in FIFO order."""
    return catalog.get_next_pending_configs(read_table(spark, data_dir, "train_ops"))


def option_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint option documents to identify equivalent ones regardless of formatting."""
    return submissions.compute_fingerprints(read_table(spark, data_dir, "option_texts"))


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration's state, exposing partial writes from interrupted training jobs."""
    return catalog.audit_registry(
        *read_tables(spark, data_dir, "train_ops", "models", "guesses")
    )


def parse_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trainer's progress log lines into iteration and error values."""
    return logs.parse_progress_lines(read_table(spark, data_dir, "train_runs"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the completion report for every finished training run."""
    return logs.build_run_report(
        *read_tables(spark, data_dir, "train_runs", "train_ops")
    )


def model_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest 52 model cards for the overview page, with options and error sparklines."""
    return catalog.build_model_cards(
        *read_tables(spark, data_dir, "train_ops", "models")
    )


def model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored model with its content hash, ranked from newest to oldest."""
    return catalog.build_model_inventory(read_table(spark, data_dir, "models"))


def lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every saved forecast to its models and configurations."""
    return catalog.build_forecast_lineage(
        *read_tables(spark, data_dir, "guesses", "models", "train_ops")
    )


def model_for_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored model for each configuration."""
    return catalog.join_latest_model(
        *read_tables(spark, data_dir, "train_ops", "models")
    )


def model_detail(
    spark: SparkSession, data_dir: str, pattern: str = "trend__%"
) -> DataFrame:
    """Return the diagram and weights of models with a forecast and a matching identifier."""
    return catalog.get_model_detail(
        *read_tables(spark, data_dir, "models", "guesses"), pattern
    )


def error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's training error curve as plotted in its chart."""
    return logs.build_error_curves(read_table(spark, data_dir, "models"))
