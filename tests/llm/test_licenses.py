from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal
from tillhouse.llm.license_templates import PROPRIETARY, TEMPLATES
from tillhouse.llm.licenses import detect_licenses, scan_licenses
from tillhouse.session import create_local_df

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
# License header of a fictional program, line-wrapped and reworded like real-world headers.
GPL_HEADER = """/*
 * Copyright (C) 2020 Example Ltd. All rights reserved.
 * Frobnicator is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public
 * License as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */"""


def test_each_template_matches_its_own_license(spark):
    detected_df = detect_licenses(
        create_documents_df(spark, [text for _, text in TEMPLATES])
    )
    assert_rows_equal(
        detected_df.select("doc_id", "license", "cosine"),
        [(doc_id, license_id, 1.0) for doc_id, (license_id, _) in enumerate(TEMPLATES)],
    )


def test_detects_notices_at_any_position_and_ignores_mentions(spark):
    cases = [
        (f"{GPL_HEADER}\n{generate_text(1, 50)}", "GPL-2.0"),
        (f"{generate_text(2, 30_000)}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            f"{generate_text(3, 20)} This work is licensed under the GNU General Public License, version 3. So.",
            "GPL-3.0",
        ),
        (f"All rights reserved.\n{MIT}", "MIT"),
        (f"{MIT}\n{generate_text(5, 30)}\nIt bundles this:\n{GPL_HEADER}", "MIT"),
        ("ALL RIGHTS RESERVED", PROPRIETARY),
        ("Licensed under the Frobnicator License.", None),
        ("She studied at MIT, and has a license to fly.", None),
        (generate_text(4, 5000), None),
    ]
    detected_df = detect_licenses(
        create_documents_df(spark, [text for text, _ in cases])
    )
    assert_rows_equal(
        detected_df.select("doc_id", "license"),
        [
            (doc_id, license_id)
            for doc_id, (_, license_id) in enumerate(cases)
            if license_id
        ],
    )


def test_distinguishes_related_licenses_and_versions(spark):
    gfdl_notice = (
        "Permission is granted to copy, distribute and/or modify this manual under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation."
    )
    cases = [
        (gfdl_notice, "GFDL-1.3"),
        (GPL_HEADER.replace("version 2", "version 1"), "GPL-1.0"),
        (GPL_HEADER.replace("GNU General", "GNU Library General"), "LGPL-2.0"),
        ("Distributed under the Mozilla Public License, version 1.1.", "MPL-1.1"),
        ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
        (
            "It is under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
            "CC-BY-ND-4.0",
        ),
        # Nonexistent versions. For the GPL header, only "All rights reserved" still matches.
        (GPL_HEADER.replace("version 2", "version 27"), PROPRIETARY),
        ("Licensed under the Apache License, Version 7.5.", None),
    ]
    detected_df = detect_licenses(
        create_documents_df(spark, [text for text, _ in cases])
    )
    assert_rows_equal(
        detected_df.select("doc_id", "license"),
        [
            (doc_id, license_id)
            for doc_id, (_, license_id) in enumerate(cases)
            if license_id
        ],
    )


def test_file_uses_own_notice_or_inherits_from_nearest_license_file(spark):
    files = {
        1: ("repo/LICENSE", MIT, ("MIT", 1, "own")),
        2: ("repo/src/deep/a.py", "code", ("MIT", 1, "inherited")),
        3: ("./repo//vendor/COPYING.txt", APACHE, ("Apache-2.0", 3, "own")),
        4: ("/repo/vendor/lib/b.py", None, ("Apache-2.0", 3, "inherited")),
        5: ("repo/vendor/lib/c.c", GPL_HEADER, ("GPL-2.0", 5, "own")),
        6: ("repo/vendor/LICENSE-MIT", MIT, ("MIT", 6, "own")),
        7: ("repo/private/licence.md", "Ask us first.", ("NOASSERTION", 7, "own")),
        8: ("repo/private/d.py", "code", ("NOASSERTION", 7, "inherited")),
        9: ("repository/e.py", "code", (None, None, "none")),
        10: (None, "code", (None, None, "none")),
        11: ("", "code", (None, None, "none")),
    }
    files_df = create_local_df(
        spark,
        [(doc_id, *file[:2]) for doc_id, file in files.items()],
        "doc_id long, path string, text string",
    )
    scanned_df = scan_licenses(files_df).select(
        "doc_id", "license", "granted_by", "origin"
    )
    assert_rows_equal(
        scanned_df, [(doc_id, *file[2]) for doc_id, file in files.items()]
    )


def test_edge_case_rows(spark):
    root_license_df = create_local_df(
        spark, [(99, "LICENSE", MIT)], "doc_id long, path string, text string"
    )
    files_df = (
        create_edge_case_documents(spark)
        .withColumn("path", F.lit("a/b"))
        .unionByName(root_license_df, allowMissingColumns=True)
    )
    assert_rows_equal(
        scan_licenses(files_df).select("doc_id", "license"),
        [(doc_id, "MIT") for doc_id in (*EDGE_CASE_TEXTS, 99)],
    )


def test_empty_input(spark):
    assert (
        scan_licenses(
            create_documents_df(spark, []).withColumn("path", F.lit("a"))
        ).collect()
        == []
    )
