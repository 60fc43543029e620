"""Test detection of license statements embedded in synthetic texts."""

import random
import textwrap

import pytest

from lakeweir.llm import plans
from lakeweir.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from lakeweir.llm.licenses import find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    load_sample_texts,
)
from tests.support.frames import assert_rows

MIT_TEXT = " ".join(
    max(
        (template.text for template in LICENSE_TEMPLATES if template.license == "MIT"),
        key=len,
    ).split()
)


def test_each_template_is_best_match_for_its_own_text_at_any_offset(spark):
    rng = random.Random(1)
    template_ids = [*range(len(LICENSE_TEMPLATES))] * 12
    texts = [
        f"{generate_text(n, rng.randint(0, 300))}\n{LICENSE_TEMPLATES[template_id].text}\n{generate_text(-n, rng.randint(0, 300))}"
        for n, template_id in enumerate(template_ids)
    ]
    matches_df = find_licenses(create_corpus_df(spark, texts)).select(
        "doc_id", "template", "edits"
    )
    assert_rows(
        matches_df,
        [(doc_id, template_id, 0) for doc_id, template_id in enumerate(template_ids)],
    )


def test_ignores_formatting_and_reports_wording_changes(spark):
    # The second and third texts are intentionally modified; the third has too many edits to match.
    texts = [
        textwrap.fill(MIT_TEXT.upper(), 50, subsequent_indent=" * "),
        MIT_TEXT.replace("free of charge", "for a fee").replace("sublicense, ", ""),
        " ".join(word for n, word in enumerate(MIT_TEXT.split()) if n % 5),
    ]
    expected_differences = ["-free of charge", "+for a fee", "-sublicense"]
    matches_df = find_licenses(create_corpus_df(spark, texts)).select(
        "doc_id", "license", "compression_rank", "edits", "differences"
    )
    assert_rows(
        matches_df, [(0, "MIT", 1, 0, []), (1, "MIT", 1, 4, expected_differences)]
    )


def test_handles_repeated_statements_near_misses_and_edge_cases(spark):
    texts = [
        "All rights reserved. " * 3 + "Licensed under CC BY-NC 4.0",
        generate_text(1, 200_000) + " Released under the MIT License",
        "All rights are reserved. Licensed under the Apache License, Version 3.0. A software license costs money.",
        *EDGE_CASE_TEXTS,
    ]
    expected = [(0, "LicenseRef-All-Rights-Reserved", start) for start in (0, 3, 6)]
    matches_df = find_licenses(create_corpus_df(spark, texts)).select(
        "doc_id", "license", "first_word"
    )
    assert_rows(matches_df, [*expected, (0, "CC-BY-NC-4.0", 9), (1, "MIT", 200_000)])


def test_custom_templates_require_cue_and_break_ties_by_order(spark):
    docs_df = create_corpus_df(spark, ["Tous droits réservés par l'auteur."])
    templates = [
        LicenseTemplate(name, "tous droits réservés") for name in ("First", "Second")
    ]
    assert_rows(
        find_licenses(docs_df, templates, ["droit"]).select("license"), [["First"]]
    )
    with pytest.raises(ValueError):
        find_licenses(docs_df, templates)


def test_finds_license_statements_in_sample_documents(spark, data_dir):
    license_by_statement = {
        "all rights reserved.": "LicenseRef-All-Rights-Reserved",
        "released under the mit license.": "MIT",
        "licensed under the apache license, version 2.0.": "Apache-2.0",
        "licensed under the gnu general public license, version 3.": "GPL-3.0-only",
        "licensed under cc by-nc 4.0.": "CC-BY-NC-4.0",
    }
    texts = {
        doc_id: " ".join((text or "").lower().split())
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    expected = [
        (doc_id, name)
        for doc_id, text in texts.items()
        for statement, name in license_by_statement.items()
        for _ in range(text.count(statement))
    ]
    assert_rows(
        plans.license_statements(spark, data_dir).select("doc_id", "license"), expected
    )
