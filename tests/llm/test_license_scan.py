import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from fillflow.llm import license_scan, queries
from fillflow.llm.license_scan import scan_licenses
from fillflow.llm.license_texts import DIGESTS, TEXTS
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def format_as_block_comment(text, width):
    paragraphs = (
        textwrap.fill(paragraph.strip(), width) for paragraph in text.split("\n\n")
    )
    return textwrap.indent("\n\n".join(paragraphs), " * ", lambda line: True)


def test_matches_only_known_license_text_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    british_mit = (
        TEXTS["MIT"].replace("sublicense", "sub-licence").replace(" and ", " & ")
    )
    bulleted_bsd = re.sub(r"\n\d\. ", "\n- ", TEXTS["BSD-3-Clause"]).replace(
        "HOLDER ", "OWNER "
    )
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2020 Ann Example\r\n{TEXTS['MIT']}",
            "MIT",
            ["MIT"],
        ),
        (
            format_as_block_comment(f"© Example Ltd\n\n{british_mit.upper()}", 47),
            "MIT",
            ["MIT"],
        ),
        (
            f"Copyright 1999 X\nAll rights reserved.\n{bulleted_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (TEXTS["BSD-2-Clause"], "BSD-2-Clause", ["BSD-2-Clause"]),
        (TEXTS["MIT"].replace("above copyright", "above\ncopyright"), "MIT", ["MIT"]),
        (TEXTS["MIT"].replace("free of charge", "for a fee"), None, []),
        (
            format_as_block_comment(f"{TEXTS['MPL-2.0']}\n\nint main() {{}}", 60),
            None,
            ["MPL-2.0"],
        ),
        ("Not licensed under the MIT License.", None, []),
        (
            f"{generate_text(1, 20_000)}\n// SPDX-License-Identifier: ISC\nLicenced under CC BY-SA 4.0",
            None,
            ["CC-BY-SA-4.0", "ISC"],
        ),
    ]
    result_df = scan_licenses(
        create_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        case[1:] for case in cases
    ]


def test_edge_case_rows_match_no_license_and_are_deduplicated(spark):
    results = scan_licenses(create_documents_df(spark, make_edge_case_rows())).collect()
    assert len(results) == len(set(make_edge_case_rows())) and not any(
        row.licenses for row in results
    )
    digests = {row.doc_id: row.canonical_sha256 for row in results}
    assert digests[0] == digests[1] == hashlib.sha256(b"").hexdigest()
    assert digests[5] == hashlib.sha256(b"plainwordstwice" * 2).hexdigest()
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system ships no licence texts"
)
def test_long_licenses_match_with_or_without_appendix(spark):
    spdx_ids = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
    }
    spdx_ids |= {
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    cases = []
    for filename, spdx_id in spdx_ids.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        cases += [
            (text, spdx_id),
            (textwrap.indent(text.upper(), "# ").replace("\n", "\r\n"), spdx_id),
            ("".join(text.partition("END OF TERMS AND CONDITIONS")[:2]), spdx_id),
            (text.replace(" may ", " may not ", 1), None),
        ]
    result_df = scan_licenses(
        create_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert [row.license for row in sorted(result_df.collect())] == [
        case[1] for case in cases
    ]
    assert len({digest for _, digest in DIGESTS}) == len(DIGESTS)


def test_catalog_accepts_reported_digest_instead_of_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "Do as\nyou like!"), (2, "do AS you like"), (3, "Do not.")]
    )
    digest = scan_licenses(docs_df).filter("doc_id = 1").first().canonical_sha256
    entries = [("A", digest.upper()), ("B", None)]
    catalog_df = spark.createDataFrame(
        entries, "license string, canonical_sha256 string"
    )
    result_df = scan_licenses(docs_df, catalog_df).select("doc_id", "license")
    assert dict(result_df.collect()) == {1: "A", 2: "A", 3: None}


def test_matches_against_catalog_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "BROADCAST_DIGESTS", 0)
    entries = [
        ("B", "Do as you like."),
        ("A", "do AS you like"),
        ("C", None),
        ("D", "..."),
    ]
    catalog_df = spark.createDataFrame(entries, "license string, text string")
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "Do as\nyou like!"), (2, "")]), catalog_df
    )
    assert dict(result_df.select("doc_id", "license").collect()) == {1: "A", 2: None}


def test_query_finds_declared_licenses_without_python_udfs(spark, medium_tables):
    statements = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }

    def normalize(line):
        return "".join(filter(str.isalnum, line.lower()))

    expected = {}
    for doc_id, text in read_table_rows(medium_tables, "documents", "doc_id", "text"):
        lines = set(map(normalize, text.split("\n")))
        expected[doc_id] = ",".join(
            v for k, v in statements.items() if normalize(k) in lines
        )
    result_df = queries.license_scan(spark, medium_tables)
    assert dict(result_df.select("doc_id", "licenses").collect()) == expected
    assert sum(map(bool, expected.values())) > 20
    assert not re.search(
        "Python|Arrow|RDD", str(result_df._jdf.queryExecution().executedPlan())
    )
