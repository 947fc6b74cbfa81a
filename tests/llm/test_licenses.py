"""Tests for license scanning. All copyright holders named here are fictional."""

from __future__ import annotations

import hashlib
import re
import textwrap
from importlib import resources

from claimyard.llm import queries
from claimyard.llm.license_catalogue import builtin_catalogue, read_catalogue
from claimyard.llm.licenses import scan_licenses
from tests.builders import create_df
from tests.llm.corpus import create_documents_df, generate_text

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def read_license_text(name: str) -> str:
    return (
        resources.files("claimyard.llm")
        .joinpath(f"license_texts/{name}.txt")
        .read_text(encoding="utf-8")
    )


def test_matches_text_variants_but_not_modified_terms(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    cases = {
        f"MIT License\n\nCopyright (c) 2021 Ann Example\n\n{mit}": ("MIT", ["MIT"]),
        "# © Ann Example\r\n"
        + textwrap.indent(mit.upper(), "# ").replace("\n", "\r\n"): ("MIT", ["MIT"]),
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace("HOLDERS", "\nOWNERS"): ("MIT", ["MIT"]),
        mit.replace("above copyright", "above\ncopyright").replace(" and ", " & "): (
            "MIT",
            ["MIT"],
        ),
        f"Copyright 1999 Example Ltd.\nAll rights reserved.\n{bsd}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        mit.replace("free of charge", "for a fee"): (None, []),
        mit + "Not for commercial use.": (None, []),
        f"{generate_text(0, 50_000)}\n// released under the MIT licence\nSPDX-License-Identifier: ISC": (
            None,
            ["ISC", "MIT"],
        ),
        "This is not released under the MIT License.": (None, []),
        "Copyright 2020 Ann Example": (None, []),
        "": (None, []),
        None: (None, []),
    }
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(cases)), builtin_catalogue(spark)
    )
    assert [
        (row.text_license, row.licenses) for row in sorted(result_df.collect())
    ] == list(cases.values())
    assert not re.search(
        "Python|InPandas|InArrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_detects_file_headers_and_version_ranges(spark):
    header = """
    /* Copyright (C) 2004 Ann Example
     *
     * This library is free software; you can redistribute it and/or
     * modify it under the terms of the GNU Lesser General Public
     * License as published by the Free Software Foundation; either
     * version 2.1 of the License, or (at your option) any later version.
     *
     * This library is distributed in the hope that it will be useful,
     * but WITHOUT ANY WARRANTY; without even the implied warranty of
     * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
     * Lesser General Public License for more details.
     *
     * You should have received a copy of the GNU Lesser General Public
     * License along with this library; if not, see <http://www.gnu.org/licenses/>.
     */
    """
    cases = {
        header: "LGPL-2.1-or-later",
        header.replace("2.1", "3")
        .replace("Lesser", "")
        .replace("library", "program"): "GPL-3.0-or-later",
        header.replace("2.1", "4"): None,
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0-only",
        "Licensed under the GPLv3 or later.": "GPL-3.0-or-later",
        **{
            read_license_text(name).upper(): name
            for name in ("0BSD", "ISC", "MPL-2.0", "Unlicense", "Zlib")
        },
    }
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(cases)), builtin_catalogue(spark)
    )
    assert [row.text_license for row in sorted(result_df.collect())] == list(
        cases.values()
    )


def test_normalizes_adjacent_spelling_variants(spark):
    catalogue_df = create_df(
        spark,
        "license string, text string",
        [("A", "This License. License to sublicense, 5 percent")],
    )
    rows = [(1, "This Licence. Licence to sub-licence, 5 per cent")]
    assert (
        scan_licenses(create_documents_df(spark, rows), catalogue_df)
        .first()
        .text_license
        == "A"
    )


def test_handles_edge_case_documents_and_catalogue_entries(spark):
    catalogue_rows = [
        ("B", "Free  to use!"),
        ("A", "free to use"),
        (None, "other"),
        ("Blank", "--"),
        ("Null", None),
    ]
    catalogue_df = create_df(spark, "license string, text string", catalogue_rows)
    rows = [(1, "FREE\nto use."), (1, "FREE\nto use."), (None, "other"), (2, "")]
    actual = {
        row.doc_id: row[1:]
        for row in scan_licenses(
            create_documents_df(spark, rows), catalogue_df
        ).collect()
    }
    digests = [
        hashlib.sha256(text).hexdigest() for text in (b"free to use", b"other", b"")
    ]
    assert actual == {
        1: (digests[0], "A", ["A"]),
        None: (digests[1], None, []),
        2: (digests[2], None, []),
    }
    assert (
        scan_licenses(create_documents_df(spark, []), catalogue_df.limit(0)).collect()
        == []
    )


def test_reads_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it\nas you like.")
    (row,) = scan_licenses(
        create_documents_df(spark, [(1, "use it as you like")]),
        read_catalogue(spark, tmp_path),
    ).collect()
    assert row.text_license == "Own-1.0"


def test_detects_license_notices_in_corpus(spark, corpus_dir, texts):
    expected = {
        doc_id: sorted(
            {
                NOTICES[line.strip()]
                for line in text.split("\n")
                if line.strip() in NOTICES
            }
        )
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, corpus_dir).collect()
    } == expected
