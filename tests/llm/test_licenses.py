"""Test that templates match required text exactly and license names are detected at any position."""

import random
import re

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from touchtrail.llm.license_templates import Template
from touchtrail.llm.licenses import compile_template, scan_licenses
from touchtrail.llm.queries import license_notices

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
GRANT_TEMPLATE = Template(
    "grant",
    "<<beginOptional>>Notice:<<endOptional>> You may <<beginOptional>>freely <<beginOptional>>and "
    'gladly<<endOptional>><<endOptional>> copy <<var;name="work";original="it";match=".+">> until '
    '<<var;name="year";original="2030";match="\\d{4}">>.',
)


def brute_force_license_scan(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    span = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *span, ",".join(labels)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("you may copy it until 2030", (6, 4, {"work": "it", "year": "2030"})),
        (
            "you may freely copy my song until 1999 ok",
            (8, 5, {"work": "my song", "year": "1999"}),
        ),
        (
            "you may freely and gladly copy wait until dark until 2001",
            (11, 7, {"work": "wait until dark", "year": "2001"}),
        ),
        ("you may and gladly copy it until 2030", None),
        ("you may not copy it until 2030", None),
        ("you may copy until 2030", None),
        ("you may copy it until tomorrow", None),
        ("you may copy a b c d e until 2030", None),
        ("you may copy it", None),
    ],
)
def test_template_matches_optional_and_variable_regions(text, expected):
    assert (
        compile_template(GRANT_TEMPLATE, max_replaced_words=4).run(
            text.encode().split(), 0
        )
        == expected
    )


def test_automaton_matches_equivalent_regex():
    markup = 'a <<beginOptional>>b a<<endOptional>> <<var;name="x";original="";match=".*">> b c'
    automaton = compile_template(Template("t", markup), max_replaced_words=2)
    rng = random.Random(0)
    for text in ("".join(rng.choices("abc", k=8)) for _ in range(3_000)):
        actual = automaton.run([letter.encode() for letter in text], 0)
        expected = re.match("a(ba)?.{0,2}?bc", text)
        assert (actual and actual[0]) == (expected and expected.end())


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>>",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "a <<b>>",
    ],
)
def test_invalid_markup_raises(markup):
    with pytest.raises(ValueError):
        compile_template(Template("bad", markup))


def test_detects_known_license_notices(spark):
    expected_labels = {
        "# Licensed under the\n# APACHE Licence, 2.0": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": {"apache"},
        "the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        "GNU Lesser General Public License version 2.1": {"lgpl-2.1"},
        "Licensed under CC BY-NC 4.0. All rights reserved": {
            "cc-by",
            "cc-by-nc-4.0",
            "all-rights-reserved",
        },
        "This is free and unencumbered poetry released into the public domain": {
            "unlicense"
        },
        "This is free and unencumbered poetry released into the private domain": set(),
        "submit license; ｍit license; mit\u00a0license": set(),
    }
    actual = scan_licenses(documents(spark, list(enumerate(expected_labels)))).collect()
    assert {
        row.text: {notice.label for notice in row.notices} for row in actual
    } == expected_labels


def test_license_names_match_brute_force_on_sample_and_edge_cases(
    spark, small_dir, tmp_path
):
    rows = [
        *read_sample_rows(small_dir, "documents", "doc_id", "text"),
        *make_edge_case_rows(),
    ]
    rows.append((-1, "GNU general-public_License cc CC by " * 70_000))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = license_notices(spark, str(tmp_path)).collect()
    expected = [(doc_id, *brute_force_license_scan(text)) for doc_id, text in rows]
    assert sorted((row[:6] for row in actual), key=repr) == sorted(expected, key=repr)
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score < 1 and (row.score > 0) == bool(row.labels)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
