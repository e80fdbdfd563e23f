"""Ingest CSV files of anonymized transactions: ``Time``, ``V1`` to ``V28``, ``Amount`` and ``Class``.

Spark's CSV reader applies one column order to all files and does not report why a line is malformed. Headers vary
between source files, so the files are read as text and each line is joined to the column layout of its own file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    rint,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from swipewatch.functions.json_text import computed_once, constant
from swipewatch.functions.numeric import clip, null_if_missing
from swipewatch.operators.bounded import SizedLookup
from swipewatch.operators.ordering import (
    RunningCount,
    RunningSum,
    with_running_aggregates,
)
from swipewatch.schemas import LABEL, SIGNALS
from swipewatch.session import materialize, prepare_session, spread
from swipewatch.sources.files import FileSystemClient, escape_glob
from swipewatch.sources.stores import Table
from swipewatch.sources.tables import from_records, has_table, read_table

REQUIRED_FIELDS = ("Amount", "Class", "Time")
SIGNAL_FIELDS = tuple(name.upper() for name in SIGNALS)
NUM_ACCOUNTS = 2_000
CSV_GLOB = "*.{csv,CSV,csv.*}"
FILES_SCHEMA = "file_name string, first_line_id bigint, lines bigint"

# Synthetic category values, assigned to anonymized transactions by index.
MERCHANT_CATEGORIES = (
    "grocery",
    "electronics",
    "travel",
    "fashion",
    "fuel",
    "gaming",
    "health",
    "restaurants",
)
TRANSACTION_TYPES = ("chip", "online", "tap", "cash_withdrawal")
REGIONS = ("north_america", "europe", "asia", "latam", "middle_east", "africa")

_LINES_TABLE = "card_file_lines"
_NUMERIC_VALUE_PATTERN = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN)?+"
_INVALID_FIELD_PATTERN = (
    rf'(?:\A|,)(?!(?:"{_NUMERIC_VALUE_PATTERN}"|{_NUMERIC_VALUE_PATTERN})(?:,|\z))'
)


def has_lines_table(spark: SparkSession, path: str) -> bool:
    return has_table(spark, path, _LINES_TABLE)


def load_source_lines(
    spark: SparkSession, path: str, known_files: Table | None = None
) -> DataFrame:
    """Load the ``card_file_lines`` table under ``path`` if it exists, otherwise the lines of the CSV files there.

    ``known_files``, a table with ``FILES_SCHEMA``, keeps line ids stable as files are added: each new file is
    recorded there, and its ids continue from the last one assigned.
    """
    if has_lines_table(spark, path):
        return read_table(spark, path, _LINES_TABLE)
    lines = read_lines(spark, path)
    if known_files is None:
        return lines
    new_files = materialize(
        known_files.lacking(
            lines.groupBy("file_name").agg(count("*").alias("lines")), ["file_name"]
        )
    )
    next_id = known_files.read().agg(F.sum("lines")).first()[0] or 0
    file_offsets = with_running_aggregates(
        new_files, {"earlier": RunningSum("lines")}, ["file_name"]
    )
    known_files.append(
        file_offsets.withColumn("first_line_id", col("earlier") + next_id)
    )
    joined = SizedLookup(known_files.read(), ["file_name"]).attach(lines)
    return joined.withColumn("line_id", col("first_line_id") + col("line_no")).select(
        *lines.columns
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as ``(line_id, file_name, line_no, line)``. Large files are split across tasks.

    An empty file gets a null header row, so that it is reported like any other file with a missing header.
    """
    prepare_session(spark)
    FileSystemClient(spark).require(path)
    raw_lines = spark.read.text(escape_glob(path), pathGlobFilter=CSV_GLOB)
    files = from_records(
        spark,
        [{"file_name": file} for file in raw_lines.inputFiles()],
        "file_name string",
    )
    if files.isEmpty():
        raise FileNotFoundError(
            f"Found neither CSV files nor a {_LINES_TABLE} table at {path}"
        )
    lines = materialize(
        raw_lines.select(
            _normalize_uri("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    empty_files = files.select(_normalize_uri("file_name").alias("file_name")).subtract(
        lines.select("file_name").distinct()
    )
    lines = lines.unionByName(materialize(empty_files), allowMissingColumns=True)
    numbered = with_running_aggregates(
        lines,
        {"line_id": RunningCount(per=()), "line_no": RunningCount()},
        ["block", "place"],
        ["file_name"],
    )
    return materialize(numbered.select("line_id", "file_name", "line_no", "line"))


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's column count, missing required columns, acceptance status and data line count."""
    line_counts = lines.groupBy("file_name").agg(
        count_if(col("line_no") != 0).alias("data_lines")
    )
    column_names = coalesce("names", _string_array([]))
    missing = array_except(_string_array(REQUIRED_FIELDS), column_names)
    return line_counts.join(_parse_headers(lines), "file_name", "left").select(
        "file_name",
        size(column_names).alias("column_count"),
        missing.alias("missing_columns"),
        (size(missing) == 0).alias("accepted"),
        size(array_except(_string_array(SIGNAL_FIELDS), column_names)).alias(
            "absent_signals"
        ),
        "data_lines",
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its validation ``status`` and the known columns' indexes in its file (``places``)."""
    layouts = (
        _parse_headers(lines)
        .filter(size(array_except(_string_array(REQUIRED_FIELDS), "names")) == 0)
        .select(
            "file_name",
            size("names").alias("column_count"),
            transform(
                _string_array(REQUIRED_FIELDS + SIGNAL_FIELDS),
                lambda name: (array_position("names", name) - 1).cast("int"),
            ).alias("places"),
        )
    )
    comma_count = octet_length("line") - octet_length(replace("line", lit(",")))
    status = (
        when(col("places").isNull(), "file_refused")
        .when(comma_count + 1 != col("column_count"), "field_count")
        .when(col("line").rlike(_INVALID_FIELD_PATTERN), "not_a_number")
        .otherwise("ok")
    )
    data_lines = spread(lines.filter(col("line_no") != 0))
    return (
        SizedLookup(layouts, ["file_name"])
        .attach(data_lines)
        .withColumn("status", status)
    )


def parse_valid_lines(validated: DataFrame) -> DataFrame:
    """Parse the valid lines. Missing values and columns are filled with 0 and counted in ``filled_values``."""
    numbers = transform(
        "places", lambda index: null_if_missing(get("fields", index).try_cast("double"))
    )
    amount, label, time = (
        col("values")[index] for index in range(len(REQUIRED_FIELDS))
    )
    return (
        validated.filter(col("status") == "ok")
        .transform(computed_once, "fields", split(replace("line", lit('"')), ","))
        .withColumn("numbers", numbers)
        .withColumn(
            "values", transform("numbers", lambda number: coalesce(number, lit(0.0)))
        )
        .select(
            "line_id",
            "file_name",
            "line_no",
            time.alias("time_s"),
            amount.alias("amount"),
            label.try_cast("int").alias(LABEL),
            F.slice("values", len(REQUIRED_FIELDS) + 1, len(SIGNAL_FIELDS)).alias(
                "signals"
            ),
            array_size(F.filter("numbers", isnull)).alias("filled_values"),
        )
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(col("status") != "ok").select(
        "line_id", "file_name", "line_no", "line", "status"
    )


def to_transactions(df: DataFrame, id_column: str) -> DataFrame:
    """Convert anonymized rows to the ``card_transactions`` schema by adding synthetic ids and attributes.

    These are derived from the signals and the unique ``id_column``, so they are deterministic across runs.
    """
    row_id = col("row_id")

    def derive_category(signal: str, choices: Sequence[str]) -> Column:
        return get(
            _string_array(choices),
            (F.abs(col(signal) * 10_000 + row_id) % len(choices)).try_cast("int"),
        )

    signals = [col("signals")[index].alias(name) for index, name in enumerate(SIGNALS)]
    return df.select(
        col(id_column).alias("row_id"), "time_s", "amount", LABEL, *signals
    ).select(
        row_id,
        format_string("txn_%07d", row_id).alias("transaction_id"),
        format_string(
            "acct_%04d", pmod(xxhash64("v1", "v2", row_id), lit(NUM_ACCOUNTS))
        ).alias("account_id"),
        "time_s",
        "amount",
        derive_category("v3", MERCHANT_CATEGORIES).alias("merchant_category"),
        derive_category("v5", TRANSACTION_TYPES).alias("transaction_type"),
        derive_category("v7", REGIONS).alias("region"),
        clip(rint(F.abs("v6") * 365), 30, 3650).cast("int").alias("account_age_days"),
        *SIGNALS,
        LABEL,
    )


def parse_transactions_strict(lines: DataFrame) -> DataFrame:
    """Parse lines into transactions, raising ``ValueError`` on any invalid line. For callers without a quarantine."""
    validated = validate_lines(lines)
    if rejected := rejected_lines(validated).first():
        location = f"Line {rejected.line_no} of {rejected.file_name}"
        raise ValueError(
            f"{location} cannot be read ({rejected.status}). prepare_training_dataset sets such lines aside."
        )
    return to_transactions(parse_valid_lines(validated), "line_id")


def _normalize_uri(column: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for URIs without a host."""
    return regexp_replace(column, r"\A(\w+):///", "$1:/")


def _string_array(values: Sequence[str]) -> Column:
    return constant(list(values), "array<string>")


def _parse_headers(lines: DataFrame) -> DataFrame:
    fields = split(min_by("line", "line_id"), ",")
    column_names = transform(
        fields, lambda field: regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )
    return (
        lines.filter(col("line_no") == 0)
        .groupBy("file_name")
        .agg(column_names.alias("names"))
    )
