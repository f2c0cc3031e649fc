import random

import pytest

from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from yardbook.llm.licenses.scan import MatchConfig, with_licenses
from yardbook.llm.licenses.templates import (
    LICENSE_CLAUSES,
    COMMON_TEMPLATES,
    LicenseTemplate,
)


@pytest.mark.parametrize(("template", "window"), [(1, 2), (8, 30), (500, 1000)])
def test_lsh_band_count_satisfies_miss_probability_bound(template, window):
    config = MatchConfig()
    similarity = 0.8 * template / (window + 0.2 * template)
    assert (1 - similarity**2) ** config.bands(
        template, window
    ) <= config.miss_probability


def test_detects_each_license_template_at_any_offset(spark):
    texts = [
        f"{random_text(n, 7 * n)}\n{template.text.upper()} {random_text(n, n % 3)}"
        for n, template in enumerate(COMMON_TEMPLATES)
    ]
    actual = rows(with_licenses(make_documents(spark, texts)), "doc_id", "licenses")
    assert actual == [
        (n, [template.license]) for n, template in enumerate(COMMON_TEMPLATES)
    ]


def test_edited_copies_match_with_exact_containment_above_threshold(spark):
    # Synthetic license with 150 distinct words.
    rng = random.Random(0)
    original = [f"term{n}" for n in range(150)]
    copies = [
        [w if rng.random() > 0.04 else "edit" for w in original] for _ in range(200)
    ]
    texts = [
        f"{random_text(n, n)} {' '.join(copy)} {random_text(n)}"
        for n, copy in enumerate(copies)
    ]
    rows_by_id = collect_by_id(
        with_licenses(
            make_documents(spark, texts), [LicenseTemplate("own", " ".join(original))]
        )
    )
    shingles = set(sliding_windows(original, 5))
    containments = [
        len(shingles & set(sliding_windows(copy, 5))) / len(shingles) for copy in copies
    ]
    assert min(containments) < 0.8 < max(containments)
    for n, containment in enumerate(containments):
        assert [m["containment"] for m in rows_by_id[n]["matches"]] == [containment] * (
            containment >= 0.8
        )


def test_match_byte_offsets_are_correct_in_long_text(spark):
    text = f"© All rights\n * reserved. {random_text(1, 200_000)} // {LICENSE_CLAUSES['Unlicense']}"
    matches = collect_by_id(with_licenses(make_documents(spark, [text])))[0]["matches"]
    matched_texts = [
        text.encode()[match["start"] : match["stop"]].decode() for match in matches
    ]
    assert matched_texts == [
        "All rights\n * reserved",
        LICENSE_CLAUSES["Unlicense"].rstrip("."),
    ]


def test_preserves_rows_and_does_not_match_across_documents(spark):
    texts = [(1, "all rights"), (1, "reserved"), (None, None), (2, ""), (2, "")]
    input_df = with_conflicting_columns(make_documents(spark, texts), "licenses")
    for templates in (COMMON_TEMPLATES, [LicenseTemplate("wordless", "...")]):
        assert (
            rows(with_licenses(input_df, templates), "licenses", "start")
            == [([], "extra")] * 5
        )
