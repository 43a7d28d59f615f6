"""Data quality reports on how cleaning affects an extract. Each needs one pass over the core columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    expr,
    getbit,
    greatest,
    last_day,
    length,
    lit,
    nanvl,
    posexplode,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from rooftally.functions.arrays import string_array, lookup_by_name
from rooftally.functions.calendar import month_name
from rooftally.functions.logic import any_of, bit_mask, filled
from rooftally.functions.parsing import empty_as_null, is_nan_text, parse_column
from rooftally.operators.cleaning import select_core_text, holds_number, remove_commas
from rooftally.schema import (
    CORE_COLUMNS,
    INTEGER_COLUMNS,
    MEASURE_COLUMNS,
    WAREHOUSE_TYPES,
)


def _is_missing(name: str) -> Column:
    """Check whether a value is null, empty or, for measures, the string NaN. Malformed values are not missing."""
    missing_literals = "'', 'NaN'" if name in MEASURE_COLUMNS else "''"
    return expr(f"{name} IS NULL OR {name} IN ({missing_literals})")


def _count_rows_by_cleaning_mode(extract: DataFrame) -> DataFrame:
    """Return a single row with the ``raw`` row count and the count kept by each cleaning mode.

    Whether NaN drops a row in ``inferred`` mode is known only after a full scan. Rows are
    therefore pre-aggregated by their bitmask of NaN measures, which leaves at most 4,096
    counts for the final aggregation.
    """
    flags = select_core_text(extract).select(
        filled(*CORE_COLUMNS).alias("complete"),
        bit_mask(map(filled, MEASURE_COLUMNS)).alias("values"),
        bit_mask(map(is_nan_text, MEASURE_COLUMNS)).alias("nans"),
        bit_mask(
            ~holds_number(name) for name in MEASURE_COLUMNS + INTEGER_COLUMNS
        ).alias("non_numbers"),
    )
    pattern_counts = flags.groupBy(
        "complete", "nans", (col("non_numbers") == 0).alias("all_numbers")
    ).agg(
        count("*").alias("rows"),
        expr("bit_or(values & non_numbers & ~nans)").alias("strays"),
    )
    is_complete = col("complete")
    row_count = col("rows")
    totals = pattern_counts.agg(
        F.sum(row_count).alias("raw"),
        F.sum(when(is_complete, row_count)).alias("text"),
        F.sum(when(is_complete & col("all_numbers"), row_count)).alias("typed"),
        collect_list(when(is_complete, struct("nans", "rows"))).alias("complete_kinds"),
        bitwise_not(bit_or("strays")).alias("numeric_measures"),
    )
    valid_patterns = F.filter(
        "complete_kinds",
        lambda pattern: pattern["nans"].bitwiseAND(col("numeric_measures")) == 0,
    )
    inferred_count = aggregate(
        valid_patterns,
        lit(0).cast("bigint"),
        lambda acc, pattern: acc + pattern["rows"],
    )
    return totals.select(
        "raw", "text", inferred_count.alias("inferred"), "typed"
    ).fillna(0)


def size_report(extract: DataFrame) -> DataFrame:
    """Report row and column counts for the raw extract and for each of the three cleaning modes."""
    counts = _count_rows_by_cleaning_mode(extract)
    counts_by_mode = counts.withColumn("raw_rows", col("raw")).unpivot(
        "raw_rows", counts.columns, "reading", "row_count"
    )
    return counts_by_mode.select(
        "reading",
        "row_count",
        when(col("reading") == "raw", len(extract.columns))
        .otherwise(len(WAREHOUSE_TYPES))
        .alias("column_count"),
        (col("raw_rows") - col("row_count")).alias("dropped_rows"),
    )


def drop_reason_report(extract: DataFrame) -> DataFrame:
    """Report missing-value counts for each core column, and the column most often missing with it.

    ``sole_cause_rows`` counts rows missing only that column, which cleaning would keep if it were
    optional. Rows are pre-aggregated by missingness pattern, which has low cardinality.
    """
    column_names = string_array(CORE_COLUMNS)
    pattern_counts = (
        select_core_text(extract)
        .groupBy(bit_mask(map(_is_missing, CORE_COLUMNS)).alias("pattern"))
        .count()
    )
    # Add a zero-count pattern so that every column is reported even for an empty extract.
    pattern_counts = pattern_counts.union(
        extract.sparkSession.sql("SELECT 0 AS pattern, 0L AS count")
    )
    exploded_df = pattern_counts.select(
        "*", posexplode(column_names).alias("bit", "column_name")
    )
    exploded_df = exploded_df.withColumn(
        "missing", getbit("pattern", "bit") * col("count")
    )
    cooccurrences = (
        f"sum(if(bit = {other}, 0, missing * getbit(pattern, {other})))"
        for other in range(len(CORE_COLUMNS))
    )
    column_stats = exploded_df.groupBy("column_name").agg(
        F.sum("missing").alias("missing_rows"),
        F.sum(when(bit_count("pattern") == 1, col("missing")).otherwise(0)).alias(
            "sole_cause_rows"
        ),
        try_divide(F.sum("missing"), F.sum("count")).alias("missing_share"),
        array(*map(expr, cooccurrences)).alias("together"),
    )
    max_cooccurrence = array_max("together")
    top_cooccurring_column = when(
        max_cooccurrence > 0, lookup_by_name(max_cooccurrence, "together", column_names)
    )
    return column_stats.withColumn("usual_companion", top_cooccurring_column).drop(
        "together"
    )


def drop_bias_report(extract: DataFrame) -> DataFrame:
    """Report the share of rows with missing values and mean kept vs. dropped prices, per state and property type."""
    flagged_df = select_core_text(extract).select(
        *(
            empty_as_null(col(name)).alias(name)
            for name in ("state_code", "property_type")
        ),
        any_of(map(_is_missing, CORE_COLUMNS)).alias("dropped"),
        nanvl(parse_column("homes_sold", "double"), lit(None)).alias("homes_sold"),
        nanvl(parse_column("median_sale_price", "double"), lit(None)).alias("price"),
    )
    is_dropped = col("dropped")
    return flagged_df.groupBy("state_code", "property_type").agg(
        count("*").alias("raw_rows"),
        count_if(is_dropped).alias("dropped_rows"),
        (count_if(is_dropped) / count("*")).alias("dropped_share"),
        zeroifnull(F.sum(when(is_dropped, col("homes_sold")))).alias("homes_sold_lost"),
        avg(when(~is_dropped, col("price"))).alias("kept_price"),
        avg(when(is_dropped, col("price"))).alias("dropped_price"),
    )


def comma_removal_report(extract: DataFrame) -> DataFrame:
    """Report city names changed by comma removal per state, counting the spellings and region ids that map to each."""
    spellings = (
        extract.filter(col("city") != "")
        .groupBy("state_code", "city", "table_id")
        .count()
    )
    return (
        spellings.groupBy("state_code", remove_commas("city").alias("clean_city"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("city").contains(","), col("count"))).alias("changed_rows"),
            count_distinct("city").alias("spellings"),
            count_distinct("table_id").alias("region_ids"),
        )
        .filter(col("changed_rows") > 0)
    )


def period_issue_report(extract: DataFrame) -> DataFrame:
    """Count rows per month by the first period date check they fail, or ``ok`` if all pass."""
    # Aggregate before parsing, since there are few distinct periods.
    periods = select_core_text(extract).groupBy("period_begin", "period_end").count()
    begin = parse_column("period_begin", "date")
    end = parse_column("period_end", "date")
    finding = (
        when(~filled("period_begin", "period_end"), "missing")
        .when(begin.isNull() | end.isNull(), "unreadable")
        .when(end < begin, "reversed")
        .when((dayofmonth(begin) != 1) | (end != last_day(begin)), "not_a_month")
        .when(
            greatest(length("period_begin"), length("period_end")) > len("yyyy-MM-dd"),
            "has_time",
        )
        .otherwise("ok")
    )
    group_keys = (
        finding.alias("finding"),
        year(begin).alias("year"),
        month_name(begin).alias("month_name"),
    )
    return periods.groupBy(*group_keys).agg(F.sum("count").alias("row_count"))
