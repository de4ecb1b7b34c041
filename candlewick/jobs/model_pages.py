"""Process submitted training forms and build model cards and detail pages from a registry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.jobs import trainer
from candlewick.jobs.registry import Registry
from candlewick.operators import catalog, scoring
from candlewick.operators.bars import build_minute_prices
from candlewick.operators.joins import union_by_name
from candlewick.operators.submissions import parse_requests

FORM_SOURCE = "form"
_PAGE_ARRAY_COLUMNS = (
    "guessed_times",
    "guessed_closes",
    "actual_times",
    "actual_closes",
)


def build_overview_page(registry: Registry) -> DataFrame:
    """Build the model cards for the registry's overview page."""
    return catalog.build_model_cards(
        registry.view("train_ops"), registry.view("models")
    )


def build_lineage_report(registry: Registry) -> DataFrame:
    """Trace every forecast in the registry to its models and configurations."""
    return catalog.build_forecast_lineage(
        *map(registry.view, ("guesses", "models", "train_ops"))
    )


def build_detail_pages(registry: Registry, ticks: DataFrame) -> DataFrame:
    """Build the detail page for every named model in the registry."""
    forecasts = registry.view("guesses")
    models = registry.view("models")
    return scoring.build_model_pages(
        forecasts, models, scoring.get_scoring_candles(forecasts, ticks)
    )


def process_forms(
    registry: Registry, forms: DataFrame, ticks: DataFrame, as_of: datetime
) -> DataFrame:
    """Enqueue new forms, process the training queue, and return the outcome of every form.

    Each form gets a unique identifier, so its page never includes another model's forecasts.
    """
    registry.enqueue(parse_requests(forms), FORM_SOURCE, own_identifiers=True)
    trainer.process_queue(registry, build_minute_prices(ticks), as_of)

    submissions = registry.submissions(FORM_SOURCE).withColumnRenamed(
        "source_id", "request_id"
    )
    queued = submissions.filter("status = 'queued'").drop("status")
    results = (
        queued.withColumn("identifier", F.col("ops.identifier"))
        .join(registry.completions.read().select("config_id", "status"), "config_id")
        .join(
            registry.models.read().select("config_id", "error_log", "model"),
            "config_id",
            "left",
        )
        .join(
            build_overview_page(registry).select("config_id", "position"),
            "config_id",
            "left",
        )
        .join(build_detail_pages(registry, ticks), ["symbol", "identifier"], "left")
        .select(
            *("request_id", "status", "config_id", "symbol", "identifier"),
            *catalog.card_display_columns(),
            *("position", "model", *_PAGE_ARRAY_COLUMNS),
        )
    )
    return union_by_name(
        [
            results,
            submissions.filter("status = 'rejected'").select("request_id", "status"),
        ]
    )
