"""Build a tokenized training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is written to the shared checkpoint directory, so losing an executor only reruns its active tasks.

Every stage treats null text as empty, processes the full text, and returns no rows for empty input.
All stages except the last pass through their input columns, regardless of name or value.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rooftally.llm import bpe
from rooftally.llm.columns import text_or_empty
from rooftally.llm.exact_dedup import drop_exact_duplicates
from rooftally.llm.language_id import filter_by_language_score, train_language_model
from rooftally.llm.mixing import mix_documents
from rooftally.llm.queries import (
    read_documents,
    default_mix_config,
    load_default_vocabulary,
)
from rooftally.llm.simhash import drop_near_duplicates
from rooftally.session import build_session
from rooftally.sources.files import repartition_for_parsing
from rooftally.sources.scratch import materialize_and_clean_up


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop texts that clearly match no known language.

    A document's own label is not used to score it, so the label may be null. Texts without letters
    are dropped, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash within Hamming distance 4, keeping each group's smallest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of words.

    A document appears once per epoch that samples it, with its original id. Documents without words
    are dropped. Each source's last text may be truncated, with ``n_chars`` updated to match.
    """
    return mix_documents(docs, default_mix_config(docs), length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` per row, dropping other input columns.

    ``round_trip`` is true if the ids decode back to the text. Duplicate rows are each encoded.
    """
    metadata_columns = ["doc_id", "lang", "source"]
    tokens = bpe.encode_and_decode("text", load_default_vocabulary())
    return docs.select(
        *metadata_columns, text_or_empty().alias("text"), tokens.alias("tokens")
    ).select(
        *metadata_columns,
        "tokens.token_ids",
        size("tokens.token_ids").cast("bigint").alias("n_tokens"),
        (col("tokens.decoded") == col("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = repartition_for_parsing(read_documents(spark, sf_dir))
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a table of documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
