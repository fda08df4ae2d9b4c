import random

import pytest

from ledgerlens.errors import AnalysisError
from ledgerlens.llm import queries
from ledgerlens.llm.license_templates import LicenseTemplate
from ledgerlens.llm.licenses import find_notices, scan_licenses
from ledgerlens.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import base_phrases
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_text

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "general public",
        "License",
        "all rights",
        "reserved",
        "byé",
        "_",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=doc_id % 25)))
        for doc_id in range(300)
    ]
    rows += EDGE_CASE_ROWS + [(400, f"{make_text(200_000, 1)}\nAll rights\nreserved")]
    result_df = scan_licenses(make_documents(spark, rows)).select(*BASE_COLUMNS)
    assert_same_rows(
        result_df, [(doc_id, *base_phrases(text)) for doc_id, text in rows]
    )


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    mit_template = "Permission is hereby granted, {}, to {} obtaining a copy of this software and {} files"
    texts = [
        mit_template.format("free of charge", "any person", "associated documentation"),
        mit_template.format(
            "free of charge", "any natural person", "related documentation"
        ),
        mit_template.format("for a fee", "any person", "associated documentation"),
        "Permission is hereby granted, free of charge, to park in front of the gate on Sundays",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0. Parts licensed under the Apache License, Version 2.0.",
        "He left MIT without a license",
    ]
    results = collect_rows(
        scan_licenses(make_documents(spark, list(enumerate(texts)))),
        "doc_id",
        "labels",
        "score",
    )
    expected_labels = [
        "mit",
        "mit",
        "",
        "",
        "gpl,gpl-3.0",
        "apache-2.0,cc-by,cc-by-nc",
        "",
    ]
    assert [row[1] for row in results] == expected_labels
    assert results[0][2] == 1 > results[1][2] > 0.8 > results[2][2] == 0


def test_handles_custom_templates_and_empty_input(spark):
    docs_df = make_documents(
        spark, [(1, "x for house use only, and again for house use only")]
    )
    (row,) = find_notices(
        docs_df, [LicenseTemplate("house", "for [house use] only")]
    ).collect()
    assert [(notice.word, notice.label) for notice in row.notices] == [
        (2, "house"),
        (8, "house"),
    ]
    assert collect_rows(scan_licenses(make_documents(spark, []))) == []
    with pytest.raises(AnalysisError, match="in brackets"):
        find_notices(docs_df, [LicenseTemplate("vague", "no phrase is marked")])


def test_sample_matches_brute_force(spark, small_data):
    rows = collect_rows(read_table(spark, small_data, "documents"), "doc_id", "text")
    result_df = queries.license_scan(spark, small_data).select(*BASE_COLUMNS)
    assert_same_rows(
        result_df, [(doc_id, *base_phrases(text)) for doc_id, text in rows]
    )
