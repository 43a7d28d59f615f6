"""A stage backed by tables: an object inventory and the objects' records as JSON payloads."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    lower,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

from rooftally.functions.arrays import string_array, lookup_by_name
from rooftally.functions.keys import STAGE_PREFIX, in_stage, is_data_file, key_matches
from rooftally.functions.parsing import sql_string_literal
from rooftally.operators.skew import LookupTable
from rooftally.schema import WAREHOUSE_TYPES
from rooftally.sources.files import overwrite_parquet, repartition_for_parsing
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.stage import (
    BY_NAME,
    StagedBatch,
    ColumnMatching,
    convert_records,
    select_requested_files,
    check_file_schema,
    text_column_name,
)

# Maximum number of keys to push down as a scan filter. Larger key sets use a join over a single scan.
MOST_PUSHED_KEYS = 10_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process and never persisted, to avoid collisions with payload content.
_NUMBER_MARKER = secrets.token_urlsafe(9)

# Captures the text up to the next number outside a string, then the number itself if a JSON delimiter follows.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def _with_parsed_fields(records_df: DataFrame) -> DataFrame:
    """Parse the payload into a ``fields`` string map, which is null unless the payload is a single JSON object.

    Spark would normalize ``1.50`` to ``1.5``, so numbers are first converted to marker-prefixed strings. It also
    ignores trailing content after an object, so the payload is wrapped in an array that must end with a sentinel.
    """
    marked_payload = regexp_replace(
        "payload", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    json_array = concat(lit("["), marked_payload, lit(f',{{"{_NUMBER_MARKER}":null}}]'))
    parsed_df = records_df.withColumn(
        "parsed",
        from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
    )
    is_single_object = (size("parsed") == 2) & map_contains_key(
        get("parsed", 1), _NUMBER_MARKER
    )
    return parsed_df.withColumn("fields", when(is_single_object, get("parsed", 0)))


def _strip_number_markers(value: Column) -> Column:
    """Remove markers to restore the original numeric literals, including in nested objects and arrays."""
    unmarked_nested = when(
        value.contains(_NUMBER_MARKER),
        regexp_replace(value, f'"{_NUMBER_MARKER}([^"]*)"', "$1"),
    ).otherwise(value)
    return when(
        value.startswith(_NUMBER_MARKER), substr(value, lit(len(_NUMBER_MARKER) + 1))
    ).otherwise(unmarked_nested)


def convert_payloads(
    records_df: DataFrame,
    matching: ColumnMatching = BY_NAME,
    column_types: Mapping[str, str] = WAREHOUSE_TYPES,
) -> DataFrame:
    """Parse each payload once and convert its fields. Matching by position requires a ``column_names`` column."""
    field_names = map_keys("fields")
    expected_names = string_array(column_types)
    if matching.by == "name":
        field_names = transform(field_names, lambda name: lower(name))
        expected_names = string_array(map(str.lower, column_types))
    elif matching.by == "position":
        expected_names = col("column_names")
    field_values = transform(map_values("fields"), _strip_number_markers)
    fields_df = _with_parsed_fields(records_df).withColumns(
        {"names": field_names, "values": field_values}
    )

    # Most records already have their fields in table order and can skip the lookup by name.
    reordered_values = transform(
        expected_names, lambda name: lookup_by_name(name, "names", "values")
    )
    aligned_values = when(col("names") == expected_names, col("values")).otherwise(
        reordered_values
    )
    projected_df = fields_df.withColumn("texts", aligned_values).selectExpr(
        "object_key",
        "row_no",
        "names IS NULL AS unreadable",
        *(
            f"get(texts, {position}) AS {text_column_name(name)}"
            for position, name in enumerate(column_types)
        ),
    )
    return convert_records(projected_df, matching, column_types)


@dataclass(frozen=True)
class PayloadStage:
    """A stage of the objects under ``prefix``: data files by default, or those whose key fully matches ``key_regex``.

    Without ``objects``, the file list is derived from ``records`` and matching by position is not
    supported. Converted records are materialized to ``converted_folder`` or scratch storage,
    because a load reads them twice and Parquet is far cheaper to read than JSON.

    The keys of a micro-batch are pushed down to the scans. If the tables are clustered by directory,
    only the row groups containing those files are read.
    """

    records: DataFrame
    objects: DataFrame | None = None
    prefix: str = STAGE_PREFIX
    converted_folder: str | None = None
    key_regex: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying tables."""
        return self.records.sparkSession

    def keys(self) -> DataFrame:
        """Return the ``object_key`` of each file."""
        objects_df = (
            self.records.select("object_key").distinct()
            if self.objects is None
            else self.objects
        )
        return objects_df.filter(self._is_file()).select("object_key")

    def selecting(self, key_regex: str) -> "PayloadStage":
        """Return a copy of this stage that selects files by the given regex."""
        return replace(self, key_regex=key_regex)

    def open(
        self,
        keys_df: DataFrame | None,
        matching: ColumnMatching,
        column_types: Mapping[str, str],
    ) -> StagedBatch:
        """Read the files in ``keys_df`` (all files if None) and convert to ``column_types``. Keys must be unique."""
        files_df = self._files(matching, column_types)
        records_df = repartition_for_parsing(self.records).filter(self._is_file())
        key_filter = None if keys_df is None else _build_pushdown_filter(keys_df)
        if key_filter is not None:
            files_df = files_df.filter(key_filter)
            records_df = records_df.filter(key_filter)
        if keys_df is not None:
            files_df = select_requested_files(files_df, keys_df)
        if matching.by == "position" or (
            key_filter is None and (keys_df is not None or self.objects is not None)
        ):
            file_lookup = LookupTable(files_df, ["object_key"])
            files_df = file_lookup.table
            records_df = (
                file_lookup.attach(records_df)
                if matching.by == "position"
                else file_lookup.keep_matching(records_df)
            )
        output_path = self.converted_folder or new_scratch_path(self.spark, "converted")
        converted_df = overwrite_parquet(
            convert_payloads(records_df, matching, column_types), output_path
        )
        return StagedBatch(
            files_df.select("object_key", "problem"), lambda: [converted_df]
        )

    def _is_file(self) -> Column:
        return (
            in_stage(self.prefix) & key_matches(self.key_regex)
            if self.key_regex
            else is_data_file(self.prefix)
        )

    def _files(
        self, matching: ColumnMatching, column_types: Mapping[str, str]
    ) -> DataFrame:
        if self.objects is None:
            if matching.by == "position":
                raise ValueError("matching by position needs the objects' file_columns")
            return self.keys().withColumn("problem", lit(None).cast("string"))
        extra_columns = (
            [col("file_columns.col_name").alias("column_names")]
            if matching.by == "position"
            else []
        )
        files_df = self.objects.filter(self._is_file())
        return files_df.select(
            "object_key",
            check_file_schema(matching, column_types).alias("problem"),
            *extra_columns,
        )


def _build_pushdown_filter(keys_df: DataFrame) -> Column | None:
    """Build a key filter for Parquet predicate pushdown, or return None if there are too many keys."""
    key_literals = [
        sql_string_literal(key)
        for (key,) in keys_df.select("object_key").take(MOST_PUSHED_KEYS + 1)
    ]
    if len(key_literals) > MOST_PUSHED_KEYS:
        return None
    return (
        expr(f"object_key IN ({', '.join(key_literals)})")
        if key_literals
        else lit(False)
    )
