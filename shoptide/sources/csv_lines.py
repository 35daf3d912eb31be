"""Parser that converts headerless CSV lines into typed records.

The feeds have no quoting, and values are not trimmed. Spark's CSV reader is too permissive for
them: it silently skips empty lines and accepts non-ASCII digits as numbers. Lines are therefore
read as text and split here according to the feed's schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, split, struct, when

from shoptide.functions.evaluation import prevent_pushdown
from shoptide.sources.feeds import CSV_FEEDS, Feed
from shoptide.sources.tables import LINE_KEY

_FIELDS_COLUMN = "csv_fields"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the `line` column, adding the typed fields of `feed`, `reason` and `bad_field`.

    `reason` is null for a valid line, otherwise 'empty_line', 'too_few_fields' or 'bad_number'.
    For 'bad_number', `bad_field` is the zero-based index of the first invalid numeric field. One
    trailing carriage return and any extra fields are ignored.
    """
    split_df = _split(lines_df)
    record = struct(
        *(expr(_build_cast_sql(feed, name)).alias(name) for name in feed.fields)
    )
    records_df = split_df.withColumn("record", prevent_pushdown(record)).select(
        *split_df.columns, "record.*"
    )
    return _with_error_columns(
        records_df, _build_validation_sql(feed, values=list(feed.fields))
    )


def parse_valid_rows(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse numbered lines and return the valid ones in the schema of the feed's typed table."""
    return (
        parse_lines(lines_df, feed)
        .where("reason IS NULL")
        .select(*LINE_KEY, *feed.loaded_fields)
    )


def get_invalid_lines(
    lines_df: DataFrame, feed: Feed, is_valid_ts: Column | None = None
) -> DataFrame:
    """Return the numbered lines that fail validation, with their raw text and error details.

    Jobs whose output supports a limited time range can pass `is_valid_ts` to also reject records
    outside that range as 'impossible_ts'.
    """
    parsed_df = parse_lines(lines_df, feed)
    if is_valid_ts is not None:
        reason = coalesce("reason", when(~is_valid_ts, "impossible_ts"))
        parsed_df = parsed_df.withColumn("reason", reason)
    return parsed_df.where("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "bad_field", "line"
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line against the schema of its `feed`, adding `reason` and `bad_field`.

    `reason` takes the same values as in `parse_lines`, plus 'unknown_feed'.
    """
    cases = " ".join(
        f"WHEN '{feed.name}' THEN {_build_validation_sql(feed, [_build_cast_sql(feed, name) for name in feed.fields])}"
        for feed in CSV_FEEDS.values()
    )
    unknown_feed_sql = _build_error_struct_sql("'unknown_feed'")
    return _with_error_columns(
        _split(lines_df), f"CASE feed {cases} ELSE {unknown_feed_sql} END"
    )


def _split(lines_df: DataFrame) -> DataFrame:
    line_sql = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return lines_df.withColumn(
        _FIELDS_COLUMN, prevent_pushdown(split(expr(line_sql), ","))
    )


def _build_cast_sql(feed: Feed, name: str) -> str:
    """Build SQL for one field's typed value. Malformed or out-of-range numbers become null."""
    field_sql = f"get({_FIELDS_COLUMN}, {list(feed.fields).index(name)})"
    data_type = feed.fields[name]
    if data_type != "string":
        return f"if({field_sql} RLIKE r'{_INTEGER_PATTERN}', try_cast({field_sql} AS {data_type}), NULL)"
    return f"nullif({field_sql}, '')" if name in feed.optional else field_sql


def _build_validation_sql(feed: Feed, values: Sequence[str]) -> str:
    """Build SQL for a line's validation result, given SQL for the typed value of each field."""
    rules = [
        (f"{_FIELDS_COLUMN} = array('')", _build_error_struct_sql("'empty_line'")),
        (
            f"size({_FIELDS_COLUMN}) < {len(feed.fields)}",
            _build_error_struct_sql("'too_few_fields'"),
        ),
    ]
    for position, (value, data_type) in enumerate(zip(values, feed.fields.values())):
        if data_type != "string":
            rules.append(
                (f"{value} IS NULL", _build_error_struct_sql("'bad_number'", position))
            )
    cases = " ".join(
        f"WHEN {condition} THEN {error_sql}" for condition, error_sql in rules
    )
    return f"CASE {cases} ELSE {_build_error_struct_sql('NULL')} END"


def _build_error_struct_sql(reason: str, bad_field: int | str = "NULL") -> str:
    return f"named_struct('reason', string({reason}), 'bad_field', int({bad_field}))"


def _with_error_columns(lines_df: DataFrame, error_sql: str) -> DataFrame:
    validated_df = lines_df.drop("reason", "bad_field").withColumn(
        "fault", prevent_pushdown(expr(error_sql))
    )
    return validated_df.select("*", "fault.*").drop("fault", _FIELDS_COLUMN)
