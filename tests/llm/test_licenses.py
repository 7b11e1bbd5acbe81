"""Tests for licence detection. The copyright holders and the custom licence in this module are fictional."""

import re
import textwrap

from gradestar.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    APACHE_HEADER,
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    MIT,
)
from gradestar.llm.licenses import known_licenses, read_license_folder, scan_licenses
from gradestar.llm.queries import document_licenses
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_table
from tests.support import assert_same_rows


def rewrap_text(text: str, width: int, prefix: str = "") -> str:
    paragraphs = (textwrap.fill(paragraph, width) for paragraph in text.split("\n\n"))
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda line: True)


def test_matches_license_variants_but_not_modified_terms(spark):
    bsd_variant = (
        BSD_3_CLAUSE.replace("HOLDER", "OWNER")
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace(" and ", " & ")
    )
    cases = [
        (
            f"MIT Licence\r\n\r\nCopyright (c) 2021 Example Ltd.\r\n\r\n{MIT.upper()}",
            ["MIT"],
            True,
        ),
        (
            rewrap_text(
                MIT.replace("sublicense", "sub-licence").replace('"', "”"), 31, " * "
            ),
            ["MIT"],
            True,
        ),
        (
            f"Copyright Example Org, 1999-2004\n{rewrap_text(bsd_variant, 24)}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            f"© Example. All rights reserved.\n\n{BSD_2_CLAUSE}",
            ["BSD-2-Clause", ALL_RIGHTS_RESERVED],
            True,
        ),
        (
            rewrap_text(APACHE_HEADER.replace("http:", "https:"), 70, "# ")
            + "\n\nprint(1)",
            ["Apache-2.0"],
            False,
        ),
        (
            "Text.\n// SPDX-License-Identifier: MPL-2.0\nReleased under the GNU GPL v3!",
            ["GPL-3.0", "MPL-2.0"],
            False,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        ("Not released under the MIT License.", [], False),
        ("Copyright 2020 Example Ltd.", [], False),
    ]
    result = scan_licenses(
        make_documents_df(
            spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
        )
    )
    assert_same_rows(result, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)])


def test_detects_every_known_license(spark):
    catalogue = known_licenses(spark).collect()
    result = scan_licenses(
        make_documents_df(
            spark, [(doc_id, entry.text) for doc_id, entry in enumerate(catalogue)]
        )
    )
    for row in result.collect():
        assert row.is_license_text and set(row.licenses) - {ALL_RIGHTS_RESERVED} <= {
            catalogue[row.doc_id].license_id
        }


def test_custom_catalogue_with_edge_case_rows(spark, as_if_large, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nUse it whilst it lasts."
    )
    (tmp_path / "Blank.txt").write_text("...")
    catalogue = read_license_folder(spark, str(tmp_path))
    rows = [*EDGE_CASE_ROWS, (9006, EDGE_CASE_ROWS[-2][1] + "\nUse it while it lasts")]
    expected = [
        *((doc_id, [], False) for doc_id, _ in set(EDGE_CASE_ROWS)),
        (9006, ["House-1.0"], False),
    ]
    assert_same_rows(scan_licenses(make_documents_df(spark, rows), catalogue), expected)
    assert scan_licenses(make_documents_df(spark, []), catalogue).isEmpty()


def test_scans_sample_corpus_without_python_udfs(spark, medium_dir, capsys):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        ALL_RIGHTS_RESERVED: "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    result = document_licenses(spark, medium_dir)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert_same_rows(
        result.select("doc_id", "licenses"),
        [
            (
                doc["doc_id"],
                [
                    license_id
                    for license_id, notice in notices.items()
                    if notice in doc["text"].splitlines()
                ],
            )
            for doc in read_sample_table(medium_dir, "documents")
        ],
    )
