"""Parse training logs and build error curves and completion notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import elapsed_ms
from candlewick.functions.columns import all_not_null, alias_columns
from candlewick.functions.networks import get_chart_entries, parse_log_line
from candlewick.functions.numbers import parse_int, parse_number

# The error chart spaces its points ten iterations apart, regardless of the logging interval.
CHART_ITERATION_STEP = 10

_NOTIFICATION_TEMPLATE = (
    "Training of configuration %d (%s) ran from %s to %s UTC and took %d ms."
)


def parse_progress_lines(runs_df: DataFrame) -> DataFrame:
    """Return one row per progress line, with its iteration and error where they can be parsed."""
    lines_df = runs_df.select(
        "run_id", "config_id", F.posexplode("log_lines").alias("line_no", "line")
    )
    iteration, error = parse_log_line(F.col("line"))
    return lines_df.select(
        "run_id",
        "line_no",
        "config_id",
        *alias_columns(iteration=iteration, error=error),
    )


def build_error_curves(models_df: DataFrame) -> DataFrame:
    """Return each model's error chart points, with both the displayed and the logged iteration."""
    entries = F.posexplode(get_chart_entries(F.col("error_log"))).alias(
        "index", "entry"
    )
    return models_df.select("model_id", entries).select(
        "model_id",
        *alias_columns(
            display_iteration=F.col("index") * CHART_ITERATION_STEP,
            iteration=parse_int(F.col("entry.iter")),
            error=parse_number(F.col("entry.err")),
        ),
    )


def with_notification(runs_df: DataFrame) -> DataFrame:
    """Add ``runtime_ms, identifier, recipient, notice`` to finished runs with an ``ops`` column."""
    started_at = F.col("started_at")
    finished_at = F.col("finished_at")
    runtime_ms = elapsed_ms(started_at, finished_at)
    identifier = F.col("ops.identifier")
    name = F.coalesce(identifier, F.lit("unnamed"))
    return runs_df.withColumns(
        {
            "runtime_ms": runtime_ms,
            "identifier": identifier,
            "recipient": F.col("ops.email"),
            "notice": F.format_string(
                _NOTIFICATION_TEMPLATE,
                "config_id",
                name,
                started_at.cast("string"),
                finished_at.cast("string"),
                runtime_ms,
            ),
        }
    )


def build_run_report(runs_df: DataFrame, configs_df: DataFrame) -> DataFrame:
    """Build a completion notification for each finished run of a known configuration. Nothing is sent."""
    finished_df = runs_df.filter(all_not_null("finished_at"))
    return with_notification(
        finished_df.join(configs_df.select("config_id", "ops"), "config_id")
    ).select(
        *("run_id", "config_id", "started_at", "finished_at"),
        *("runtime_ms", "identifier", "recipient", "notice"),
    )
