"""Parse the JSON progress files saved by interrupted crawls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    from_json,
    json_array_length,
    lit,
    max_by,
    posexplode_outer,
    size,
    when,
)

# Fields are first read as strings, which accept any JSON value, so only syntax errors mark a body as corrupt.
_BODY_SCHEMA = (
    "seen_urls string, remaining_queue string, saved_at string, corrupt string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def get_latest_states(saves_df: DataFrame) -> DataFrame:
    """Return each target's latest valid save (`save_id`, `saved_at`, `seen` and `queued` URLs) and `invalid_saves` count.

    A save is valid if its body is exactly one complete JSON object. A target with no valid save still gets a row,
    with a null `save_id` and empty arrays.
    """
    parsed_df = saves_df.withColumn(
        "state", from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    # The parser stops after the first value, so wrap the body in an array to detect trailing content.
    is_single_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    has_outer_braces = col("body").rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
    is_valid = coalesce(
        has_outer_braces & is_single_value & col("state.corrupt").isNull(), lit(False)
    )
    latest_df = (
        parsed_df.select(
            "target_id", "state", when(is_valid, col("save_id")).alias("save_id")
        )
        .groupBy("target_id")
        .agg(
            F.max("save_id").alias("save_id"),
            max_by("state", "save_id").alias("state"),
            count_if(col("save_id").isNull()).alias("invalid_saves"),
        )
    )
    seen, queued = (
        array_compact(coalesce(from_json(field, "array<string>"), array()))
        for field in ("state.seen_urls", "state.remaining_queue")
    )
    return latest_df.select(
        "target_id",
        "save_id",
        "state.saved_at",
        seen.alias("seen"),
        queued.alias("queued"),
        "invalid_saves",
    )


def explode_url_states(states_df: DataFrame) -> DataFrame:
    """Return one row per state and distinct `url`, replacing the `seen` and `queued` arrays with boolean flags.

    The arrays are only exploded within their partition. URLs are compared by aggregation, which distributes a skewed
    target across all tasks. A state with no URLs keeps one row, with a null `url`.
    """
    state_cols = states_df.drop("seen", "queued").columns
    combined_df = states_df.select(
        *state_cols,
        size("seen").alias("n_seen"),
        concat("seen", "queued").alias("urls")
    )
    is_seen = col("place") < col("n_seen")
    return (
        combined_df.select(
            *state_cols, "n_seen", posexplode_outer("urls").alias("place", "url")
        )
        .groupBy(*state_cols, "url")
        .agg(bool_or(is_seen).alias("seen"), bool_or(~is_seen).alias("queued"))
    )


def is_pending() -> Column:
    """Return whether a row from `explode_url_states` is queued and not yet crawled."""
    return col("queued") & ~col("seen")


def seen_urls(states_df: DataFrame) -> DataFrame:
    """Return a `target_id`, `url` row for each URL a target's crawl has already extracted, without deduplicating."""
    return states_df.select("target_id", explode("seen").alias("url"))
