"""Expressions for parsing and filtering object storage keys. All comparisons are case-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import col, left, length, substring_index

# Staging prefix for cleaned files, suffix of loadable files, and marker file of a completed folder.
STAGE_PREFIX = "transformed-data/"
DATA_SUFFIX = ".parquet"
SUCCESS_MARKER = "_SUCCESS"


def in_stage(prefix: str = STAGE_PREFIX) -> Column:
    """Return whether ``object_key`` starts with the staging prefix."""
    return col("object_key").startswith(prefix)


def is_data_file(prefix: str = STAGE_PREFIX) -> Column:
    """Return whether ``object_key`` refers to a staged file that is eligible for loading."""
    return in_stage(prefix) & col("object_key").endswith(DATA_SUFFIX)


def key_matches(regex: str) -> Column:
    """Return whether ``object_key`` fully matches a Java regular expression."""
    return col("object_key").rlike(rf"\A(?:{regex})\z")


def file_name() -> Column:
    """Return the part of ``object_key`` after the last slash."""
    return substring_index("object_key", "/", -1)


def folder() -> Column:
    """Return the part of ``object_key`` before the last slash."""
    return left("object_key", length("object_key") - length(file_name()) - 1)
