"""Parse and validate new model configurations from the form or hand-written option documents.

Both parsers return *submissions*: ``source_id``, ``submitted_at``, ``symbol``, the raw input as
``submitted``, and either the parsed ``ops`` or a rejection ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import (
    all_not_null,
    with_pushdown_barrier,
    first_failed_check,
)
from candlewick.functions.json_text import (
    ROOT_PATH,
    is_one_value,
    json_type,
    parse_json_with_sentinel,
)
from candlewick.functions.options import (
    OPTION_TYPES,
    make_identifier,
    make_options,
    options_fingerprint,
    default_options,
)
from candlewick.operators.joins import salted_join
from candlewick.session import changed_settings
from candlewick.sources.scratch import materialize

# The form accepts percentages from 0 to 100 and up to 1000 iterations.
_PERCENT_PATTERN = r"\A *0*(?:100(?:\.0+)?|[0-9]{1,2}(?:\.[0-9]+)?) *\z"
_COUNT_PATTERN = r"\A *[0-9]+ *\z"
MAX_FORM_ITERATIONS = 1000

# Maps each option to its case-sensitive JSON key in a hand-written document.
DOCUMENT_KEYS = {
    "learning_rate": "learningRate",
    "error_thresh": "errorThresh",
    "iterations": "iterations",
    "log_period": "logPeriod",
    "email": "email",
    "hidden_layers": "hiddenLayers",
    "norm": "norm",
    "identifier": "identifier",
}


def _parse_percent(percent: Column) -> Column:
    return F.when(percent.rlike(_PERCENT_PATTERN), percent.try_cast("double") / 100)


def _parse_count(text: Column) -> Column:
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("int"))


def _validate_submissions(
    df: DataFrame, id_column: str, raw_input: Column, checks: dict[str, Column]
) -> DataFrame:
    validated = df.select(
        F.col(id_column).alias("source_id"),
        "submitted_at",
        "symbol",
        raw_input.alias("submitted"),
        with_pushdown_barrier(ops=F.col("ops"), reason=first_failed_check(checks)),
    )
    return validated.withColumn("ops", F.when(F.col("reason").isNull(), F.col("ops")))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse new-model form requests into submissions, using the default log period and norm."""
    model_name = F.coalesce("model_name", F.lit(""))
    parsed = requests.withColumn(
        "ops",
        default_options(
            learning_rate=_parse_percent(F.col("learn_rate")),
            error_thresh=_parse_percent(F.col("error_thresh")),
            iterations=_parse_count(F.col("iterations")),
            email=F.coalesce("email", F.lit("")),
            hidden_layers=F.transform(F.split("hidden_layers", ","), _parse_count),
            identifier=make_identifier(model_name, F.col("request_id")),
        ),
    )
    options = F.col("ops")
    checks = {
        "symbol is missing": all_not_null("symbol"),
        "learn_rate is no number from 0 to 100": options["learning_rate"].isNotNull(),
        "error_thresh is no number from 0 to 100": options["error_thresh"].isNotNull(),
        "iterations is no integer from 0 to 1000": options["iterations"]
        <= MAX_FORM_ITERATIONS,
        "hidden_layers is no list of sizes": F.forall(
            options["hidden_layers"], lambda size: size > 0
        ),
    }
    return _validate_submissions(
        parsed, "request_id", F.to_json(F.struct(*requests.columns)), checks
    )


def _has_type(value: Column, data_type: str) -> Column:
    """Check a variant's type strictly. A cast alone would accept ``"5"`` or ``5.5`` as an int."""
    if data_type == "string":
        return json_type(value) == "STRING"
    if data_type == "double":
        return json_type(value).isin("BIGINT", "DECIMAL", "DOUBLE")
    if data_type == "int":
        return (json_type(value) == "BIGINT") & value.try_cast("int").isNotNull()
    return F.forall(
        value.try_cast("array<variant>"), lambda item: _has_type(item, "int")
    )


def parse_option_texts(documents: DataFrame) -> DataFrame:
    """Parse JSON objects into submissions, allowing unquoted keys. Validates types, not ranges."""
    text = F.col("ops_text")
    parsed_json = F.col("_sealed")
    values = {
        name: F.try_variant_get(parsed_json, f"{ROOT_PATH}.{key}", "variant")
        for name, key in DOCUMENT_KEYS.items()
    }
    checks = {
        "the text is not well-formed": is_one_value(text, parsed_json),
        "the text is no object": json_type(
            F.try_variant_get(parsed_json, ROOT_PATH, "variant")
        )
        == "OBJECT",
    }
    for name, value in values.items():
        has_valid_type = (json_type(value) == "VOID") | _has_type(
            value, OPTION_TYPES[name]
        )
        checks[f"{DOCUMENT_KEYS[name]} has the wrong type"] = has_valid_type
    options = make_options(
        **{
            name: values[name].try_cast(data_type)
            for name, data_type in OPTION_TYPES.items()
        }
    )
    # Spark accepts duplicate keys, keeping the last value, only while this setting is enabled.
    with changed_settings(
        documents.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed = documents.withColumn(
            "_sealed", parse_json_with_sentinel(text, unquoted_keys=True)
        )
        return materialize(
            _validate_submissions(
                parsed.withColumn("ops", options), "text_id", text, checks
            )
        )


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Return each valid document's fingerprint, with its duplicate group's lowest id and size."""
    fingerprints = (
        parse_option_texts(documents)
        .filter("reason IS NULL")
        .select(
            F.col("source_id").alias("text_id"),
            options_fingerprint(F.col("ops")).alias("fingerprint"),
        )
    )
    duplicate_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("text_id").alias("first_text_id"), F.count("*").alias("copies")
    )
    joined = salted_join(
        fingerprints, duplicate_groups, ["fingerprint"], salt=["text_id"]
    )
    return joined.select("text_id", "first_text_id", "copies", "fingerprint")
