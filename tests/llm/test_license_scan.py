"""Tests for locating license notices and classifying them by wording. All test documents are synthetic."""

import random
import textwrap

import pytest

from rooftally.llm import queries
from rooftally.llm.license_scan import find_licenses
from rooftally.llm.license_templates import Template, standard_templates
from tests.llm.support import sorted_tuples, generate_text

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def get_license_text(license_id):
    return next(
        template.wording
        for template in standard_templates()
        if template.license == license_id
    )


@pytest.fixture
def scan(documents):
    def scan_texts(*texts, **options):
        notices_df = documents(list(enumerate(texts))).select(
            "doc_id", find_licenses("text", **options)
        )
        return [notices for _, notices in sorted(notices_df.collect())]

    return scan_texts


def test_query_finds_all_notices_without_false_positives(spark, corpus, corpus_rows):
    results_by_id = {
        row["doc_id"]: row for row in queries.license_scan(spark, corpus).collect()
    }
    assert len(results_by_id) == len(corpus_rows)
    for row in corpus_rows:
        text, result = row["text"] or "", results_by_id[row["doc_id"]]
        if expected_licenses := sorted(
            name for notice, name in NOTICES.items() if notice in text
        ):
            assert result["licenses"] == ",".join(expected_licenses)
        elif "licen" not in text.lower() and "reserved" not in text.lower():
            assert (result["n_notices"], result["spans"]) == (0, "")


def test_each_template_is_best_match_for_its_own_text(scan):
    rng = random.Random(13)
    templates = standard_templates() * 5
    texts = [
        f"{generate_text(rng, rng.randrange(700))}\n{template.wording}\n{generate_text(rng, rng.choice([0, 99]))}"
        for template in templates
    ]
    matches = [
        [(notice["license"], notice["differences"]) for notice in notices]
        for notices in scan(*texts)
    ]
    assert matches == [[(template.license, [])] for template in templates]


def test_changed_wording_is_reported(scan):
    wrapped = textwrap.indent(
        textwrap.fill(
            get_license_text("MIT").replace("free of charge", "for payment"), 50
        ),
        " * ",
    )
    ((notice,),) = scan(wrapped.upper())
    assert (
        notice["license"] == "MIT"
        and 0.9 < notice["similarity"] < 1
        and notice["saved_bytes"] > 300
    )
    assert sorted_tuples(notice["differences"]) == [("free of charge", "for payment")]


def test_unknown_license_names_and_versions_do_not_match(scan):
    texts = [
        "Released under the XYZ License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    texts += [
        "Some rights reserved",
        "Licensed under CC BY-XX 4.0",
        "My driving licence is reserved.",
        "",
        None,
    ]
    assert scan(*texts) == [[]] * len(texts)


def test_several_notices_in_a_very_long_text(scan):
    filler = generate_text(random.Random(14), 100_000)
    text = (
        f"😀 All rights reserved.\n{get_license_text('BSD-3-Clause')}\n{filler}\n"
        + "Released under the GPLv3. " * 200
    )
    (notices,) = scan(text)
    assert [notice["license"] for notice in notices] == [
        "All-Rights-Reserved",
        "BSD-3-Clause",
    ] + ["GPL-3.0"] * 200
    assert [text[notices[i]["start"] : notices[i]["end"]] for i in (0, -1)] == [
        "All rights reserved",
        "Released under the GPLv3",
    ]


def test_custom_templates_require_a_cue_word(scan):
    templates = [Template("Picnic", "Whoever reads this owes the author one sandwich.")]
    ((notice,),) = scan(
        "Note: whoever reads this owes the author one sandwich",
        templates=templates,
        cues=["owes"],
    )
    assert (notice["license"], notice["start"], notice["similarity"]) == (
        "Picnic",
        6,
        1.0,
    )
    with pytest.raises(ValueError, match="Picnic"):
        find_licenses("text", templates)


def test_null_and_duplicate_rows(documents):
    docs = documents(
        [(1, "All rights reserved"), (1, "All rights reserved"), (None, None)]
    )
    licenses_df = docs.select("doc_id", find_licenses("text")["license"])
    assert sorted_tuples(licenses_df) == [(1, ["All-Rights-Reserved"])] * 2 + [
        (None, [])
    ]
