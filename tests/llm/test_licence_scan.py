"""Licence texts found in any spelling, and nothing else."""

import textwrap

from ordermill.llm import licence_scan


def test_usual_licence_files(spark):
    full = {licence: text for licence, text in licence_scan.KNOWN if len(text) > 900}
    wrapped = {licence: "\n".join(textwrap.wrap(" ".join(full[licence].split()), 78)) for licence in ("MIT", "BSD-3-Clause")}
    # The copyright holder is made up.
    texts = [f"{title}\n\nCopyright (c) 2021 Some Author\n\n{wrapped[licence]}\n" for licence, title in (("MIT", "MIT License"), ("BSD-3-Clause", "BSD 3-Clause License"))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, full["Apache-2.0"], full["GPL-3.0"]])], "doc_id bigint, text string, source string")
    found = sorted((r.doc_id, r.licence) for r in licence_scan.licences(docs).where("whole").collect())
    assert found == [(0, "MIT"), (1, "BSD-3-Clause"), (2, "Apache-2.0"), (3, "GPL-3.0")]


def test_equivalent_spellings_match_and_other_texts_do_not(spark):
    full = max((text for licence, text in licence_scan.KNOWN if licence == "MIT"), key=len)
    rows = [
        (1, "(c) 2020 Some Author\n" + full.upper().replace(",", " ,")),
        (2, "Prose first.\nlicenced under the apache licence v2.0\nReleased under the MIT License!"),
        (3, "Released under the MIT licence"),
        (4, full[:-20]), (5, None), (6, ""), (7, "\n\n"), (8, "Prose. Released under the MIT licence"),
        (3, "Released under the MIT licence"), (9, "x" * 100_000),
    ]
    docs = spark.createDataFrame([(*r, "s", "clash") for r in rows], "doc_id bigint, text string, source string, digest string")
    found = sorted((r.doc_id, r.licence, r.whole) for r in licence_scan.licences(docs).collect())
    assert found == [(1, "MIT", True), (2, "Apache-2.0", False), (2, "MIT", False), (3, "MIT", True), (3, "MIT", True)]
    assert licence_scan.licences(docs.limit(0)).count() == 0
