"""Corpus queries with default parameters, over the ``documents`` and ``embeddings`` tables in a data directory.

Texts and token ids are returned as digests, so that the results of two runs are cheap to compare.
"""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from rooftally.llm import bpe
from rooftally.llm.exact_dedup import label_exact_duplicates
from rooftally.llm.language_id import identify_language, train_language_model
from rooftally.llm.license_scan import find_licenses
from rooftally.llm.line_dedup import drop_common_lines
from rooftally.llm.mixing import MixConfig, cyclic_weights, plan_mix
from rooftally.llm.secret_scan import RANDOM_KIND, RULES, find_secrets
from rooftally.llm.simhash import label_near_duplicates
from rooftally.llm.substring_dedup import drop_repeated_passages
from rooftally.llm.vector_search import quantize, top_inner_products
from rooftally.sources.files import escape_glob, repartition_for_parsing

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/documents.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def default_mix_config(docs: DataFrame) -> MixConfig:
    """Build the default mix: a corpus-sized word budget, source weights cycling 5, 2, 1, and at most three epochs."""
    return MixConfig(cyclic_weights(docs, [5, 2, 1]), total_share=1.0, max_epochs=3)


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    round_trip = bpe.encode_and_decode("text", load_default_vocabulary(tokenizer_dir))
    digests = arrow_udf(
        _token_digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )(round_trip)
    docs = repartition_for_parsing(read_documents(spark, data_dir))
    return docs.select("doc_id", digests.alias("tokens")).select("doc_id", "tokens.*")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id to keep, comparing whitespace-normalized text."""
    return label_exact_duplicates(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the rule-based findings."""
    docs = read_documents(spark, data_dir)
    kinds = [rule.kind for rule in RULES]
    kind_order = array_position(lit([*kinds, RANDOM_KIND]), col("kind"))
    span = struct(
        "start",
        kind_order.alias("place"),
        concat_ws(":", "kind", "start", "end").alias("label"),
    )

    def concat_span_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    findings = (
        find_secrets(repartition_for_parsing(docs))
        .groupBy(col("doc_id").alias("found_in"))
        .agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in kinds),
            concat_span_labels(col("kind") != RANDOM_KIND).alias("by_rules"),
            concat_span_labels(lit(True)).alias("spans"),
        )
    )
    joined = docs.select("doc_id").join(
        findings, col("doc_id").eqNullSafe(col("found_in")), "left"
    )
    return joined.select(
        "doc_id",
        *(coalesce(kind, lit(0)).alias(f"n_{kind}") for kind in kinds),
        sha2(coalesce("by_rules", lit("")), 256).alias("base_sha256"),
        coalesce("spans", lit("")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents, and return line counts and a digest of the remaining text."""
    return drop_common_lines(
        read_documents(spark, data_dir), min_documents=5, min_length=40
    ).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("bigint").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and ``lang:start:end`` spans, holding 25% of documents out of training."""
    docs = repartition_for_parsing(read_documents(spark, data_dir))
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        identify_language("text", model).alias("found"),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        _format_spans("found.spans", "lang").alias("spans"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 4)."""
    labelled = label_near_duplicates(
        repartition_for_parsing(read_documents(spark, data_dir)),
        shingle_words=4,
        max_distance=4,
    )
    return labelled.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    embeddings = spark.read.parquet(f"{escape_glob(data_dir)}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, and its notices as ``license:start:end`` and as JSON with wording differences."""
    scanned = repartition_for_parsing(read_documents(spark, data_dir)).select(
        "doc_id", find_licenses("text").alias("found")
    )
    reworded = F.filter("found", lambda notice: size(notice["differences"]) > 0)
    return scanned.select(
        "doc_id",
        array_join(sort_array(array_distinct("found.license")), ",").alias("licenses"),
        size("found").cast("bigint").alias("n_notices"),
        size(reworded).cast("bigint").alias("n_reworded"),
        _format_spans("found", "license").alias("spans"),
        to_json("found").alias("notices"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    docs = read_documents(spark, data_dir)
    mix_plan = plan_mix(docs, default_mix_config(docs))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 13-word windows that occur in a document with a smaller id, and return word counts and a text digest."""
    deduplicated = drop_repeated_passages(
        repartition_for_parsing(read_documents(spark, data_dir)), window_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def _token_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield token counts and digests of ``encode_and_decode`` output. Ids are hashed as little-endian uint32."""
    for batch in batches:
        token_ids, decoded = batch.flatten()
        fields = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            "decoded_sha256": [
                hashlib.sha256(text_bytes).hexdigest()
                for text_bytes in decoded.to_pylist()
            ],
        }
        yield pa.record_batch(fields).to_struct_array()


def _format_spans(spans_col: str, label_field: str) -> Column:
    return array_join(
        transform(
            spans_col,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
