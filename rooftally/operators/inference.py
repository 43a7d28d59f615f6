"""Type inference and profiling for the string columns of an extract.

Spark's built-in CSV inference can only read files, accepts values such as ``1d`` as numbers, and does
not report how many values support a type. Here inference is a single aggregation over any DataFrame.
Values are classified map-side, and only a few counts per column are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    when,
    xxhash64,
)

from rooftally.functions.arrays import string_array
from rooftally.functions.measures import SKETCH_BITS
from rooftally.functions.parsing import (
    EXTRACT_TYPE_PATTERNS,
    STAGE_TYPE_PATTERNS,
    as_text,
    empty_as_null,
    matches_pattern,
    parse_column,
)

VALUE_CLASSES = ("int", "bigint", "decimal", "date", "timestamp", "other")

# The value classes that each type can represent, ordered from narrowest type to widest.
VALUE_CLASSES_BY_TYPE = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "decimal"),
    "date": ("date",),
    "timestamp": ("date", "timestamp"),
}


def _unpivot_columns(extract: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column ``position`` and string ``value`` (null if empty)."""
    cells = extract.select(
        posexplode(array(*map(as_text, extract.columns))).alias("position", "value")
    )
    return cells.withColumn("value", empty_as_null(col("value")))


def _attach_column_names(extract: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace the positions in ``stats`` with column names, keeping columns that have no statistics."""
    one_row = extract.sparkSession.range(1, numPartitions=1)
    names = one_row.select(
        posexplode(string_array(extract.columns)).alias("position", "column_name")
    )
    return names.join(stats, "position", "left").drop("position")


def _classify_value() -> Column:
    """Return the first of ``VALUE_CLASSES`` that matches ``value``. Cheap prechecks limit most values to one regex."""
    value = col("value")
    bigint_value = value.try_cast("bigint")
    integer_class = when(bigint_value.between(-(2**31), 2**31 - 1), "int").when(
        bigint_value.isNotNull(), "bigint"
    )
    return (
        when((F.ascii(value) > ord("9")) & ~value.startswith("NaN"), "other")
        .when(
            ~value.contains(".")
            & matches_pattern("value", STAGE_TYPE_PATTERNS["bigint"]),
            integer_class.otherwise("decimal"),
        )
        .when(matches_pattern("value", EXTRACT_TYPE_PATTERNS["double"]), "decimal")
        .when(parse_column("value", "date", STAGE_TYPE_PATTERNS).isNotNull(), "date")
        .when(
            parse_column("value", "timestamp_ntz", STAGE_TYPE_PATTERNS).isNotNull(),
            "timestamp",
        )
        .otherwise("other")
    )


def profile_column_types(extract: DataFrame) -> DataFrame:
    """Return each column's narrowest compatible type and its value counts per class.

    A single incompatible value makes a column ``string``; the counts show how many caused the fallback.
    Null and empty values are ignored, and a column with no other values is also ``string``.
    """
    classified = (
        _unpivot_columns(extract)
        .filter(col("value").isNotNull())
        .select("position", _classify_value().alias("class"))
    )
    counts = classified.groupBy("position").agg(
        *(count_if(col("class") == name).alias(name) for name in VALUE_CLASSES)
    )
    value_count = sum(map(col, VALUE_CLASSES))
    compatible_types = [
        when(sum(map(col, classes)) == value_count, name)
        for name, classes in VALUE_CLASSES_BY_TYPE.items()
    ]
    return (
        _attach_column_names(extract, counts)
        .fillna(0)
        .select(
            "column_name",
            coalesce(
                when(value_count > 0, coalesce(*compatible_types)), lit("string")
            ).alias("inferred_type"),
            (col("int") + col("bigint")).alias("integer_values"),
            *(
                col(name).alias(f"{name}_values")
                for name in ("decimal", "date", "timestamp", "other")
            ),
        )
    )


def infer_column_types(extract: DataFrame) -> dict[str, str]:
    """Return a mapping from column name to inferred Spark type name."""
    inferred = (
        profile_column_types(extract).select("column_name", "inferred_type").collect()
    )
    return {
        name: "timestamp_ntz" if data_type == "timestamp" else data_type
        for name, data_type in inferred
    }


def with_inferred_types(extract: DataFrame) -> DataFrame:
    """Cast each column of the extract to its inferred type. No value is lost."""
    types = infer_column_types(extract)

    def cast_column(name: str) -> Column:
        return (
            empty_as_null(as_text(name))
            if types[name] == "string"
            else as_text(name).try_cast(types[name])
        )

    return extract.select(*(cast_column(name).alias(name) for name in extract.columns))


def profile_columns(extract: DataFrame) -> DataFrame:
    """Return exact null and non-null counts, min and max lengths, and an approximate distinct count per column.

    Empty strings count as null. A fixed-size HyperLogLog sketch avoids shuffling the distinct values.
    """
    digest = when(col("value").isNotNull(), xxhash64("value"))
    stats = (
        _unpivot_columns(extract)
        .select("position", length("value").alias("length"), digest.alias("digest"))
        .groupBy("position")
        .agg(
            (count("*") - count("length")).alias("null_rows"),
            count("length").alias("filled_rows"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg("digest", SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )
    )
    return _attach_column_names(extract, stats).fillna(
        0, ["null_rows", "filled_rows", "distinct_values"]
    )
