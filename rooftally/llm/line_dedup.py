"""Removing lines that many documents share, such as menus and footers, with built-in functions only.

Counting works on 128-bit hashes of the lines. The texts meet the result only once, as a list of
line positions per document, and are not shuffled at all while those lists fit a broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    unhex,
)

from rooftally.llm.columns import ascii_lower, document_key, bind_once, text_or_empty
from rooftally.operators.skew import LookupTable
from rooftally.sources.scratch import materialize

_WHITESPACE_CHARS = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Per row: ``doc_id``, the remaining ``text``, ``n_lines`` before, and the ``dropped`` positions from 0.

    Lines end at line feeds, and an empty text is one empty line. A line's key is the line without
    outer ASCII white space and with A-Z in lower case. A key of at least ``min_length`` code points
    that at least ``min_documents`` hold loses all its lines, except in the largest id that holds it.

    Rows that share an id count as one document, and each gets the result for its own text. A row
    without an id counts as no document, and so keeps no common line.
    """
    lines = docs.select(document_key(), split(text_or_empty(), "\n").alias("lines"))
    lines = lines.select("document", posexplode("lines").alias("position", "line"))
    keys = lines.withColumn("line", btrim("line", lit(_WHITESPACE_CHARS))).filter(
        length("line") >= min_length
    )
    line_hash = unhex(substring(sha2(ascii_lower(col("line")), 256), 1, 32))
    hashed = materialize(
        keys.select("document", "position", line_hash.alias("line_hash"))
    )

    doc_id = col("document.doc_id")
    counted = hashed.groupBy("line_hash").agg(
        count_distinct(doc_id).alias("holders"), F.max(doc_id).alias("keeper")
    )
    common = LookupTable(
        counted.filter(col("holders") >= min_documents).drop("holders"), ["line_hash"]
    )
    losing = common.attach(hashed).filter(doc_id.isNull() | (doc_id != col("keeper")))
    dropped = losing.groupBy("document").agg(
        sort_array(collect_set("position")).alias("dropped")
    )

    marked = LookupTable(dropped, ["document"]).attach(
        docs.select(document_key(), text_or_empty().alias("text")), "left"
    )
    positions = coalesce("dropped", array().cast("array<int>"))
    return marked.select(
        doc_id,
        bind_once(
            split("text", "\n"),
            lambda all_lines: _join_remaining_lines(all_lines, positions),
        ).alias("text"),
        size(split("text", "\n")).cast("bigint").alias("n_lines"),
        positions.alias("dropped"),
    )


def _join_remaining_lines(lines: Column, dropped: Column) -> Column:
    staying = array_except(sequence(lit(0), size(lines) - 1), dropped)
    return array_join(transform(staying, lambda position: lines[position]), "\n")
