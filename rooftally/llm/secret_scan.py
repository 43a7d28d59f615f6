"""Finding credentials in texts, with built-in functions only.

Rules find the secrets that have a known form. Beyond those, every long run of symbols goes through
a battery of randomness tests, and is reported unless it shows structure. The texts are read once,
and only positions and p-values leave the reading task, so no secret reaches a shuffle or a file.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from rooftally.llm.columns import document_key, bind_once, text_or_empty
from rooftally.llm.randomness import filter_random_tokens, run_randomness_tests
from rooftally.sources.scratch import materialize

RANDOM_KIND = "random"


@dataclass(frozen=True)
class Rule:
    """A Java pattern. Its leftmost non-overlapping matches count if ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_random_length: int = 20,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """One row per finding: ``doc_id``, ``kind``, ``start``, ``end``, ``encoding`` and ``p_value``.

    A span is a whole match, in code points from 0 and without its end. Every match of a rule is
    reported, also where rules overlap. Findings of the kind ``random`` are added unless they lie
    within another finding; only they have an encoding and a p-value.

    A text without findings has no row. Repeated rows are reported once, different texts under one
    id each have their own findings, and a null id is carried along like any other.
    """
    # Runs of letters and digits are tested on their own too, since a prefix or a path may hide a key.
    candidates = [
        Rule(
            RANDOM_KIND, f"([A-Za-z0-9+/_-]{{{min_random_length},}})={{0,2}}", group=1
        ),
        Rule(RANDOM_KIND, f"[A-Za-z0-9]{{{min_random_length},}}"),
    ]
    spans = materialize(_find_candidate_spans(docs, [*rules, *candidates]))
    is_random = col("kind") == RANDOM_KIND
    random = filter_random_tokens(spans.filter(is_random), false_discovery_rate)
    earlier = Window.partitionBy("document").orderBy("start", desc("end"), is_random)
    return (
        spans.filter(~is_random)
        .unionByName(random)
        .withColumn(
            "covered_to",
            F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(~is_random | (col("end") > coalesce("covered_to", lit(0))))
        .select("document.doc_id", "kind", "start", "end", "encoding", "p_value")
    )


def _find_candidate_spans(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The spans of all rules' matches, with the battery's verdict on those of the random kind."""
    by_rule = array(*(_matches(col("text"), rule) for rule in rules))
    matches = (
        docs.select(document_key(), text_or_empty().alias("text"))
        .select("document", posexplode(by_rule).alias("rule", "matches"))
        .select("document", "rule", posexplode("matches").alias("index", "match"))
        .select("document", "rule", "index", "match.*")
        .withColumns(
            {
                "length": length("token"),
                "token": when(col("kind") == RANDOM_KIND, col("token")),
            }
        )
    )
    tested = run_randomness_tests(matches).select(
        *matches.drop("token").columns, "encoding", "p_value"
    )
    end = F.sum(col("gap") + col("width")).over(
        Window.partitionBy("document", "rule").orderBy("index")
    )
    return (
        tested.repartition("document")
        .dropDuplicates(["document", "rule", "index"])
        .withColumn("end", end)
        .filter(col("length") >= col("min_length"))
        .selectExpr(
            "document",
            "kind",
            "`end` - width AS start",
            "`end`",
            "length",
            "encoding",
            "p_value",
        )
        .distinct()
    )


def _matches(text: Column, rule: Rule) -> Column:
    """Each match with the ``gap`` since the one before, from which a running sum gives positions."""

    def describe(whole: Column) -> Column:
        parts = arrays_zip(
            whole.alias("whole"),
            regexp_extract_all(text, lit(rule.pattern), rule.group).alias("token"),
            F.slice(split(text, rule.pattern), 1, size(whole)).alias("before"),
        ).cast("array<struct<whole: string, token: string, before: string>>")
        return when(size(whole) > 0, transform(parts, fields))

    def fields(part: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            lit(rule.min_length).alias("min_length"),
            length(part["before"]).alias("gap"),
            length(part["whole"]).alias("width"),
            part["token"].alias("token"),
        )

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), describe)
