"""Column profiling to identify usable features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

from swipewatch.functions.json_text import constant
from swipewatch.functions.numeric import null_if_missing, to_double_array
from swipewatch.schemas import CATEGORIES, IDENTIFIERS, LABEL
from swipewatch.sources.tables import from_records

# The relative rank error is at most 1/4,000.
QUANTILE_ACCURACY = 4_000
# 2**14 registers give a standard error below 1%.
HLL_PRECISION = 14
WHOLE_TABLE = "all"


def classify_feature(field: StructField) -> str:
    """Return ``categorical`` for IDs and categories, ``numeric`` for numeric or boolean features, else ``excluded``."""
    if field.name in IDENTIFIERS + CATEGORIES:
        return "categorical"
    is_numeric = isinstance(
        field.dataType, (NumericType, BooleanType)
    ) and field.name not in ("row_id", LABEL)
    return "numeric" if is_numeric else "excluded"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's feature kind, missing count and exact distinct count in one scan."""
    fields = df.schema.fields
    unpivoted = df.select(
        inline(
            array(
                *[
                    _to_common_type(column_no, field)
                    for column_no, field in enumerate(fields, 1)
                ]
            )
        )
    )
    is_missing = col("number").isNull() & col("text").isNull()
    counts = (
        unpivoted.groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(when(is_missing, col("count"))).alias("missing_count"),
            count_if(~is_missing).alias("distinct_count"),
        )
    )
    column_metadata = from_records(
        df.sparkSession,
        [
            {
                "column_name": field.name,
                "column_no": column_no,
                "feature_kind": classify_feature(field),
            }
            for column_no, field in enumerate(fields, 1)
        ],
        "column_name string, column_no int, feature_kind string",
    )
    profile = column_metadata.join(counts, "column_no", "left").fillna(0)
    return profile.select(*column_metadata.columns, "missing_count", "distinct_count")


def unpivot_numeric_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(feature_no, value)`` rows, with missing values as null.

    This lets one small aggregation handle any number of columns.
    """
    unpivoted = df.select(
        posexplode(to_double_array(columns)).alias("feature_no", "value")
    )
    return unpivoted.withColumn("value", null_if_missing("value"))


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count of each column's non-missing values."""
    feature_stats = (
        unpivot_numeric_features(df, columns)
        .groupBy("feature_no")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
        )
    )
    features = from_records(
        df.sparkSession,
        [
            {"feature_no": feature_no, "feature_name": name}
            for feature_no, name in enumerate(columns)
        ],
        "feature_no int, feature_name string",
    )
    quartiles = col("quartiles")
    return features.join(feature_stats, "feature_no", "left").select(
        "feature_name",
        coalesce("value_count", lit(0)).alias("value_count"),
        quartiles[0].alias("lower_quartile"),
        quartiles[1].alias("median_value"),
        quartiles[2].alias("upper_quartile"),
    )


def approximate_cardinalities(
    df: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Estimate distinct counts per column and period, and for the whole table by merging the HLL sketches."""
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashes = [when(col(name).isNotNull(), xxhash64(name)) for name in columns]
    sketches = [
        struct(
            count(name).alias("values"),
            hll_sketch_agg(value_hash, HLL_PRECISION).alias("sketch"),
        )
        for name, value_hash in zip(columns, hashes)
    ]
    # A placeholder row with a null period ensures that an empty input still yields whole-table counts of zero.
    placeholder = df.sparkSession.range(1, numPartitions=1).select()
    return (
        df.withColumn("period", period)
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(array(*sketches).alias("columns"))
        .select("period", posexplode("columns").alias("column_no", "column"))
        .withColumn(
            "span",
            explode(
                array_compact(array(col("period").cast("string"), lit(WHOLE_TABLE)))
            ),
        )
        .groupBy(
            constant(list(columns), "array<string>")[col("column_no")].alias(
                "column_name"
            ),
            "span",
        )
        .agg(
            F.sum("column.values").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("column.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )


def _to_common_type(column_no: int, field: StructField) -> Column:
    """Wrap a value in a struct type shared by all columns. Integers are cast to string to keep 64-bit precision."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return struct(
        lit(column_no).alias("column_no"),
        (null_if_missing(field.name) if is_float else lit(None).cast("double")).alias(
            "number"
        ),
        (lit(None) if is_float else col(field.name)).cast("string").alias("text"),
    )
