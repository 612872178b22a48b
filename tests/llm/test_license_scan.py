"""Licence detection ignores cosmetic differences but rejects changed terms. The copyright holders are fictional."""

from __future__ import annotations

import textwrap
from itertools import combinations_with_replacement
from pathlib import Path
from random import Random

from deskscope.llm import jobs, license_catalog
from deskscope.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    built_in_catalog,
    read_catalog,
)
from deskscope.llm.license_scan import find_licenses, license_report
from tests.llm.corpus import create_documents_df, generate_text, table
from tests.support import (
    assert_keyed_rows,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)

LICENSE_TEXTS = {
    path.stem: path.read_text()
    for path in Path(license_catalog.__file__).with_name("license_texts").iterdir()
}
MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]


def _format_as_comment(text: str) -> str:
    return textwrap.fill(
        " ".join(text.split()), 60, initial_indent=" * ", subsequent_indent=" * "
    )


def test_matches_cosmetic_variants_but_not_changed_terms(spark):
    cases = [(text, [license_id]) for license_id, text in LICENSE_TEXTS.items()] + [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Example Ltd\r\n\r\n{MIT.upper()}",
            ["MIT"],
        ),
        (f"/*\n * © 2020 A. Person\n{_format_as_comment(MIT)}\n */", ["MIT"]),
        (
            MIT.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace('"', "”"),
            ["MIT"],
        ),
        (
            f"Copyright 2001 Example\nAll rights reserved.\n{BSD.replace('HOLDER', 'OWNER')}",
            ["BSD-3-Clause"],
        ),
        (
            BSD.replace("1.", "*").replace("2.", "(b)").replace("3.", "-"),
            ["BSD-3-Clause"],
        ),
        (LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), ["Apache-2.0"]),
        (MIT.replace("free of charge", "for a fee"), []),
        (f"{MIT}The Software shall be used for good.", []),
        ("Not released under the MIT License.", []),
    ]
    report = license_report(
        create_documents_df(spark, [text for text, _ in cases]), built_in_catalog(spark)
    )
    expected = {
        doc_id: {"licenses": licenses, "is_license_text": bool(licenses)}
        for doc_id, (_, licenses) in enumerate(cases)
    }
    assert_keyed_rows(report, ["doc_id"], expected)


def test_reports_line_ranges_for_paragraph_and_line_matches(spark):
    text = (
        f"Intro\n\n{LICENSE_TEXTS['MPL-2.0']}\nMore\nSPDX-License-Identifier: MIT\nEnd"
    )
    matches_df = find_licenses(
        create_documents_df(spark, ["Before", text]), built_in_catalog(spark)
    )
    expected = {
        (1, "MPL-2.0"): {"scope": "paragraph", "first_line": 3, "last_line": 4},
        (1, "MIT"): {"scope": "line", "first_line": 7, "last_line": 7},
    }
    assert_keyed_rows(matches_df, ["doc_id", "license_id"], expected)


def test_finds_multi_paragraph_license_in_source_file(spark):
    def build_source_file(terms: str) -> str:
        return f"#!/bin/sh\n# Copyright 2020 Example\n{textwrap.indent(terms, '# ')}\necho hello\n\nexit 0"

    altered_texts = [
        MIT.replace("free", "void"),
        MIT[:-30],
        f"{MIT}The Software shall be used for good.\n",
    ]
    matches_df = find_licenses(
        create_documents_df(
            spark, [*map(build_source_file, [*LICENSE_TEXTS.values(), *altered_texts])]
        ),
        built_in_catalog(spark),
    )
    expected = {
        (doc_id, license_id): {
            "scope": "passage" if "\n\n" in terms else "paragraph",
            "first_line": 3,
            "last_line": 2 + terms.count("\n"),
        }
        for doc_id, (license_id, terms) in enumerate(LICENSE_TEXTS.items())
    }
    assert_keyed_rows(matches_df, ["doc_id", "license_id"], expected)


def test_reports_only_outermost_matching_spans(spark, tiny_batches):
    rng = Random(4)
    clauses = ["permission", "warranties", "conditions apply", ""]
    catalog_texts = {
        " ".join(rng.choices(clauses[:3], k=rng.randint(1, 4))) for _ in range(12)
    }
    doc_lines = [rng.choices(clauses, k=rng.randint(0, 12)) for _ in range(200)]
    expected = []
    for doc_id, lines in enumerate(doc_lines):
        nonblank_line_numbers = [number for number, line in enumerate(lines, 1) if line]
        spans = {
            (first, last): terms
            for first, last in combinations_with_replacement(nonblank_line_numbers, 2)
            if first == last or not {first - 1, last + 1} & set(nonblank_line_numbers)
            if (terms := " ".join(filter(None, lines[first - 1 : last])))
            in catalog_texts
        }
        expected += [
            {
                "doc_id": doc_id,
                "license_id": terms,
                "first_line": first,
                "last_line": last,
            }
            for (first, last), terms in spans.items()
            if sum(start <= first and last <= end for start, end in spans) == 1
        ]
    catalog = spark.createDataFrame(
        [(terms, terms) for terms in catalog_texts], "license_id string, text string"
    )
    matches_df = find_licenses(
        create_documents_df(spark, ["\n".join(lines) for lines in doc_lines]), catalog
    )
    assert len(expected) > 100
    assert_same_rows(collect_rows(matches_df.select(*expected[0])), expected)


def test_detects_license_notices_in_sample_documents(spark, sample_dir):
    license_id_by_notice = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0-only",
        "All rights reserved": ALL_RIGHTS_RESERVED,
        "MIT License": "MIT",
    }
    expected = {
        row["doc_id"]: {
            "licenses": [
                license_id
                for notice, license_id in license_id_by_notice.items()
                if notice in (row["text"] or "")
            ]
        }
        for row in read_table_rows(sample_dir, "documents")
    }
    assert_keyed_rows(jobs.document_licenses(spark, sample_dir), ["doc_id"], expected)


def test_handles_edge_case_rows_with_custom_catalog(spark, tmp_path, as_if_large):
    for name, text in {
        "Own-1.0.txt": "Do as you like.",
        "Twin": "DO AS YOU LIKE",
        "Empty.txt": "© 2020\n",
    }.items():
        (tmp_path / name).write_text(text)
    catalog = read_catalog(spark, str(tmp_path)).union(
        spark.sql("VALUES (NULL, 'nameless'), ('Textless', NULL)")
    )
    licensed = [
        (1, f"{generate_text(Random(9), 400_000)}\ndo as you like"),
        (None, "x\nDo as you like!\ny\nDo as you like"),
    ]
    unlicensed = [
        (1, "nameless"),
        (2, None),
        (3, ""),
        (4, "\n\n"),
        (None, "Copyright 2020 Nobody"),
    ]
    docs = table(
        spark,
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in licensed * 2 + unlicensed
        ],
    )
    expected = [
        {
            "doc_id": doc_id,
            "has_license": bool(licenses),
            "licenses": licenses,
            "is_license_text": False,
        }
        for group, licenses in ((licensed * 2, ["Own-1.0"]), (unlicensed, []))
        for doc_id, _ in group
    ]
    assert_same_rows(collect_rows(license_report(docs, catalog)), expected)


def test_handles_empty_documents_or_catalog(spark):
    catalog = built_in_catalog(spark)
    assert collect_rows(license_report(create_documents_df(spark, []), catalog)) == []
    assert [
        row["licenses"]
        for row in collect_rows(
            license_report(create_documents_df(spark, [MIT]), catalog.filter("false"))
        )
    ] == [[]]
