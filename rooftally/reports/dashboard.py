"""Aggregates for dashboards. Rows are not deduplicated; NaN and infinity are treated as null.

Prices are city-level medians, so they are combined as means weighted by homes sold. Window
functions run only over aggregated rows.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    expr,
    floor,
    get,
    greatest,
    grouping,
    grouping_id,
    least,
    lit,
    month,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    sqrt,
    try_divide,
    when,
)

from rooftally.functions.calendar import (
    MONTH_NAMES,
    month_name,
    month_start,
    month_name_from_number,
)
from rooftally.functions.logic import all_of, all_not_null
from rooftally.functions.measures import (
    finite,
    has_sales,
    is_finite,
    is_positive,
    positive_or_null,
    weighted_mean,
)
from rooftally.schema import MEASURE_COLUMNS, METRO_COLUMN


def _year() -> Column:
    return F.year("period_begin").alias("year")


def _weighted_price() -> Column:
    return weighted_mean(
        positive_or_null("median_sale_price"), positive_or_null("homes_sold")
    ).alias("weighted_price")


def _kpi_input_columns() -> dict[str, Column]:
    """Return the additive row-level expressions used to compute the KPIs."""
    return {
        "rows": lit(1),
        "sold": finite("homes_sold"),
        "priced_sales": when(has_sales(), col("homes_sold")),
        "turnover": when(has_sales(), col("homes_sold") * col("median_sale_price")),
        "dom_sum": finite("median_dom"),
        "dom_count": is_finite("median_dom").cast("int"),
        "ratio_sum": finite("avg_sale_to_list"),
        "ratio_count": is_finite("avg_sale_to_list").cast("int"),
    }


def _kpi_aggregates() -> list[Column]:
    """Return the KPI aggregate expressions over ``_kpi_input_columns`` or their subtotals."""
    return [
        F.sum("sold").alias("homes_sold"),
        try_divide(F.sum("turnover"), F.sum("priced_sales")).alias("weighted_price"),
        try_divide(F.sum("dom_sum"), F.sum("dom_count")).alias("mean_dom"),
        try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias("mean_sale_to_list"),
    ]


def kpi_cube(facts: DataFrame) -> DataFrame:
    """Compute KPIs and distinct city counts over a cube of state, property type and year.

    ``rolled_up`` is the grouping ID, which distinguishes totals from null keys. Its bits mark the
    rolled-up dimensions: 4 for state, 2 for property type and 1 for year.
    """
    keys = ["state_code", "property_type", "year"]
    # Pre-aggregate by city, because the cube expands each input row into eight.
    subtotals = facts.groupBy("state_code", "property_type", _year(), "table_id").agg(
        *(F.sum(column).alias(name) for name, column in _kpi_input_columns().items())
    )
    cube = subtotals.cube(*keys).agg(
        F.sum("rows").alias("row_count"),
        count_distinct("table_id").alias("regions"),
        *_kpi_aggregates(),
        grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def live_tiles(
    facts: DataFrame,
    *,
    state_code: str | None = None,
    property_type: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Compute all dashboard tiles for the given filters in one scan and one small shuffle.

    The ``total`` tile has one row. The tiles by year, month name, state, property type and city
    have one row per ``label``.
    """
    filters = {
        "state_code": state_code,
        "property_type": property_type,
        "year(period_begin)": year,
    }
    labels = {
        "year": F.year("period_begin").cast("string"),
        "month": month_name("period_begin"),
        "state": col("state"),
        "property_type": col("property_type"),
        "city": when(all_not_null("city"), concat_ws(", ", "city", "state_code")),
    }
    filtered = facts.filter(
        all_of(
            expr(field) == value
            for field, value in filters.items()
            if value is not None
        )
    )
    # A zero-count placeholder ensures the total tile exists even when no rows match the filters.
    placeholder = facts.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    kpi_inputs = filtered.withColumns(labels | _kpi_input_columns()).unionByName(
        placeholder, allowMissingColumns=True
    )
    grouped = kpi_inputs.groupingSets([[], *([name] for name in labels)], *labels)
    tiles = grouped.agg(
        coalesce(
            *(when(grouping(name) == 0, name) for name in labels), lit("total")
        ).alias("tile"),
        coalesce(*labels).alias("label"),
        F.sum("rows").alias("row_count"),
        *_kpi_aggregates(),
    )
    return tiles.drop(*labels).filter("row_count > 0 OR tile = 'total'")


def state_trend(facts: DataFrame) -> DataFrame:
    """Compute sales, inventory, months of supply, price and share sold above list per state and month.

    Each ratio uses only the rows where both its numerator and denominator are present.
    """
    homes_sold = positive_or_null("homes_sold")
    inventory = finite("inventory")
    supply_months = F.sum(when(homes_sold.isNotNull(), inventory)) / F.sum(
        when(inventory.isNotNull(), homes_sold)
    )
    return (
        facts.filter(all_not_null("state_code", "period_begin"))
        .groupBy("state_code", month_start("period_begin").alias("month"))
        .agg(
            F.sum(finite("homes_sold")).alias("homes_sold"),
            F.sum(inventory).alias("inventory"),
            supply_months.alias("supply_months"),
            _weighted_price(),
            weighted_mean(finite("sold_above_list"), homes_sold).alias(
                "above_list_share"
            ),
        )
    )


def most_expensive_cities(facts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` cities by price per state, property type and year, breaking ties by lowest ID."""
    cities = (
        facts.filter(
            all_not_null("state_code", "property_type", "table_id", "period_begin")
            & has_sales()
        )
        .groupBy("state_code", "property_type", _year(), "table_id")
        .agg(
            F.max("city").alias("city"),
            F.sum("homes_sold").alias("homes_sold"),
            _weighted_price(),
        )
    )
    keys = ["state_code", "property_type", "year"]
    # Spark applies the rank limit in each task before the shuffle, so even a large state shuffles few rows.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("weighted_price"), "table_id")
    )
    ranked = cities.select(
        *keys,
        rank.alias("price_rank"),
        "table_id",
        "city",
        "homes_sold",
        "weighted_price",
    )
    return ranked.filter(col("price_rank") <= count)


def seasonal_matrix(facts: DataFrame) -> DataFrame:
    """Pivot homes sold by month for each state and year, adding the annual total and the peak month."""
    month_columns = [name.lower() for name in MONTH_NAMES]
    monthly_sums = (
        F.sum(when(month("period_begin") == month_number, col("homes_sold"))).alias(
            name
        )
        for month_number, name in enumerate(month_columns, start=1)
    )
    matrix = (
        facts.filter(
            all_not_null("state_code", "period_begin") & is_finite("homes_sold")
        )
        .groupBy("state_code", _year())
        .agg(*monthly_sums, F.sum("homes_sold").alias("year_total"))
    )
    peak_month = array_position(array(*month_columns), greatest(*month_columns))
    return matrix.withColumn(
        "peak_month", month_name_from_number(peak_month.cast("int"))
    )


def type_mix(facts: DataFrame) -> DataFrame:
    """Compute each property type's share of metro area sales for each year and the previous year.

    The previous share is 0 if the area sold only other types that year, and null if it had no sales.
    """
    sales = (
        facts.filter(
            all_not_null(METRO_COLUMN, "property_type", "period_begin")
            & is_positive("homes_sold")
        )
        .groupBy(col(METRO_COLUMN).alias("metro_code"), _year(), "property_type")
        .agg(F.sum("homes_sold").alias("homes_sold"))
    )
    metro_window = Window.partitionBy("metro_code").orderBy("year")
    type_window = Window.partitionBy("metro_code", "property_type").orderBy("year")
    sales_sum = F.sum("homes_sold")
    totals = sales.withColumns(
        {
            "total": sales_sum.over(metro_window.rangeBetween(0, 0)),
            "previous": sales_sum.over(metro_window.rangeBetween(-1, -1)),
        }
    )
    return totals.select(
        *sales.columns,
        (col("homes_sold") / col("total")).alias("sales_share"),
        (
            coalesce(sales_sum.over(type_window.rangeBetween(-1, -1)), lit(0))
            / col("previous")
        ).alias("previous_share"),
    )


def price_bands(
    facts: DataFrame, width: int = 50_000, top_band: int = 2_000_000
) -> DataFrame:
    """Compute row counts, sales and cumulative sales share per year, property type and price band."""
    capped_price = floor(least("median_sale_price", lit(top_band)))
    bands = (
        facts.filter(all_not_null("property_type", "period_begin") & has_sales())
        .groupBy(
            _year(),
            "property_type",
            (capped_price - capped_price % width).alias("band_from"),
        )
        .agg(F.count("*").alias("row_count"), F.sum("homes_sold").alias("homes_sold"))
    )
    window = Window.partitionBy("year", "property_type").orderBy("band_from")
    total = F.sum("homes_sold").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return bands.withColumn(
        "cumulative_share", F.sum("homes_sold").over(window) / total
    )


def correlations(facts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per property type and measure pair, using rows with both values."""
    pairs = list(combinations(MEASURE_COLUMNS, 2))
    measures = facts.filter(all_not_null("property_type")).withColumns(
        {name: finite(name) for name in MEASURE_COLUMNS}
    )
    # Each row expands to 45 pairs, which feed directly into the partial aggregation and are never shuffled.
    stack_args = ", ".join(
        f"{pair_index}, {a}, {b}" for pair_index, (a, b) in enumerate(pairs)
    )
    paired = measures.selectExpr(
        "property_type", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    )

    def has_variance(name: str) -> Column:
        value = when(all_not_null("a", "b"), col(name))
        return F.min(value) < F.max(value)

    pearson = try_divide(
        regr_sxy("b", "a"), sqrt(regr_sxx("b", "a")) * sqrt(regr_syy("b", "a"))
    )
    pair_stats = paired.groupBy("property_type", "pair").agg(
        regr_count("b", "a").alias("pair_rows"),
        when(has_variance("a") & has_variance("b"), pearson).alias("correlation"),
    )
    names_a, names_b = map(list, zip(*pairs, strict=True))
    return pair_stats.select(
        "property_type",
        get(lit(names_a), "pair").alias("measure_a"),
        get(lit(names_b), "pair").alias("measure_b"),
        "pair_rows",
        "correlation",
    )
