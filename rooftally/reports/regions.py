"""City coverage estimates and entity resolution for city IDs."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    translate,
    trim,
    when,
)

from rooftally.functions.calendar import month_start
from rooftally.functions.logic import all_not_null
from rooftally.functions.measures import SKETCH_BITS
from rooftally.operators.cleaning import remove_commas
from rooftally.operators.components import connected_components
from rooftally.operators.skew import LookupTable
from rooftally.reports.series import monthly_window
from rooftally.schema import METRO_COLUMN
from rooftally.sources.scratch import materialize


def estimate_city_coverage(published: DataFrame) -> DataFrame:
    """Estimate distinct cities per state for each month and trailing year; a null state means all states.

    A single scan builds one HyperLogLog sketch per state and month. These are merged for totals and trailing years.
    """
    state_sketches = (
        published.filter(all_not_null("state_code", "table_id", "period_begin"))
        .groupBy("state_code", month_start("period_begin").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("table_id", SKETCH_BITS).alias("cities"),
        )
    )
    monthly_sketches = state_sketches.groupingSets(
        [["state_code", "month"], ["month"]], "state_code", "month"
    ).agg(F.sum("rows").alias("row_count"), hll_union_agg("cities").alias("cities"))
    window_12m = monthly_window("state_code").rangeBetween(-11, 0)
    return monthly_sketches.select(
        "state_code",
        "month",
        "row_count",
        hll_sketch_estimate("cities").alias("regions_month"),
        hll_sketch_estimate(hll_union_agg("cities").over(window_12m)).alias(
            "regions_12m"
        ),
    )


def resolve_region_identities(published: DataFrame) -> DataFrame:
    """Map each ``table_id`` to its city's canonical (lowest) ID and number of linked IDs.

    Two IDs are the same city if they ever shared a name within one state and metro area, directly
    or transitively. Name matching ignores commas, leading and trailing spaces, and ASCII case.
    """
    normalized_name = translate(
        trim(remove_commas("city")), string.ascii_uppercase, string.ascii_lowercase
    )
    has_match_key = (
        (normalized_name != "") & (col("state_code") != "") & (col(METRO_COLUMN) != "")
    )
    name_variants = (
        published.filter(all_not_null("table_id"))
        .select("table_id", "city", "state_code", METRO_COLUMN)
        .distinct()
    )
    match_key = when(
        has_match_key, struct(normalized_name.alias("name"), "state_code", METRO_COLUMN)
    )
    keyed_ids = materialize(name_variants.select("table_id", match_key.alias("place")))

    # Linking each ID to the lowest ID with the same match key needs one edge per ID instead of one per pair.
    shared_keys = (
        keyed_ids.filter(all_not_null("place"))
        .groupBy("place")
        .agg(F.min("table_id").alias("smallest"), F.max("table_id").alias("largest"))
        .filter(col("smallest") < col("largest"))
    )
    components = connected_components(
        LookupTable(shared_keys, ["place"])
        .attach(keyed_ids)
        .select("table_id", "smallest")
    )
    singletons = keyed_ids.selectExpr(
        "table_id AS node", "table_id AS component", "1L AS size"
    )
    return (
        singletons.unionByName(components)
        .groupBy(col("node").alias("table_id"))
        .agg(F.min("component").alias("region_key"), F.max("size").alias("linked_ids"))
    )
