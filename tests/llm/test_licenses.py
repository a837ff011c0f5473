"""License detection tests. All repositories and copyright holders are fictional."""

import math
import textwrap
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from hazegrid.llm.license_templates import TEMPLATES
from hazegrid.llm.licenses import match_templates, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    assert_native_plan,
    random_text,
    collect_row_counts,
    table,
)

FULL_TEXT = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def files(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), path=pa.string(), text=pa.string())


def as_comment(text):
    return textwrap.indent(textwrap.fill(text, 70), "// ") + "\nint main() {}\n"


def test_file_notice_takes_precedence_over_nearest_directory_license(spark):
    cases = [
        (
            "r/LICENSE",
            "Copyright (c) 2020 Quill Works\n\n" + FULL_TEXT["MIT"],
            "MIT",
            "license_file",
            "r/LICENSE",
        ),
        ("r/a/b/c/deep.py", "print()", "MIT", "inherited", "r/LICENSE"),
        ("./r//null.py", None, "MIT", "inherited", "r/LICENSE"),
        (
            "r/license.py",
            "def check_license(): return permission",
            "MIT",
            "inherited",
            "r/LICENSE",
        ),
        (
            "r/own.c",
            as_comment(FULL_TEXT["Apache-2.0"]),
            "Apache-2.0",
            "header",
            "r/own.c",
        ),
        ("r/two.c", as_comment(FULL_TEXT["GPL-2.0"]), "GPL-2.0", "header", "r/two.c"),
        (
            "r/lesser.c",
            as_comment(FULL_TEXT["LGPL-3.0"]),
            "LGPL-3.0",
            "header",
            "r/lesser.c",
        ),
        (
            "r/b.c",
            "All rights reserved.\n" + as_comment(FULL_TEXT["BSD-3-Clause"]),
            "BSD-3-Clause",
            "header",
            "r/b.c",
        ),
        (
            "r/mine.c",
            "Copyright 2021 Quill Works. All rights reserved.",
            "LicenseRef-Reserved",
            "header",
            "r/mine.c",
        ),
        (
            "r/long.txt",
            LONG_TEXT + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "r/long.txt",
        ),
        (
            "r/v/COPYING",
            f"{random_text(1, 900)}\n\n{FULL_TEXT['GPL-3.0']}",
            "GPL-3.0",
            "license_file",
            "r/v/COPYING",
        ),
        ("r/v/x/y.c", "", "GPL-3.0", "inherited", "r/v/COPYING"),
        ("r/v2/y.c", "", "MIT", "inherited", "r/LICENSE"),
        ("r/v2/y.c", "", "MIT", "inherited", "r/LICENSE"),
        (
            "r/s/LICENCE.txt",
            "Ask for permission first.",
            "NOASSERTION",
            "license_file",
            "r/s/LICENCE.txt",
        ),
        ("r/s/z.c", "", "NOASSERTION", "inherited", "r/s/LICENCE.txt"),
        ("d/LICENSE-ISC", FULL_TEXT["ISC"], "ISC", "license_file", "d/LICENSE-ISC"),
        (
            "d/LICENSE-BSD",
            FULL_TEXT["BSD-2-Clause"],
            "BSD-2-Clause",
            "license_file",
            "d/LICENSE-BSD",
        ),
        ("d/lib.rs", "", "BSD-2-Clause AND ISC", "inherited", "d/LICENSE-BSD"),
        ("other/readme", "A driving license is needed.", None, "none", None),
        (None, "Released under the MIT License.", "MIT", "header", None),
        (None, "plain", None, "none", None),
        ("", "plain", None, "none", None),
    ]
    result = scan_licenses(
        files(spark, [(None, path, text) for path, text, *_ in cases])
    )
    expected = Counter((path, *expected_values) for path, _, *expected_values in cases)
    assert (
        collect_row_counts(result, "path", "license", "origin", "license_path")
        == expected
    )


def test_detects_wrapped_notices_without_per_line_comment_markers(spark):
    before, after = (textwrap.fill(random_text(seed, 600), 76) for seed in (1, 2))
    delimiters = [
        ("\n", "\n"),
        ("", ""),
        ("/*\n", "\n*/"),
        ("<!-- ", " -->"),
        ('"' * 3, '"' * 3),
        ("'" * 3, "'" * 3),
    ]
    cases = [("r/LICENSE", FULL_TEXT["MIT"], "MIT", "license_file")]
    for name in (
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "Apache-2.0",
    ):
        wrapped = textwrap.fill(FULL_TEXT[name], 76)
        multi_paragraph = ".\n\n".join(
            textwrap.fill(sentence, 76)
            for sentence in " ".join(wrapped.split()).split(". ")
        )
        for notice in (wrapped, multi_paragraph, wrapped.replace("\n", "\r\n\r\n")):
            for opening, closing in delimiters:
                cases.append(
                    (
                        f"r/{len(cases)}",
                        f"{before}\n{opening}{notice}{closing}\n{after}",
                        name,
                        "header",
                    )
                )
    cases += [
        (
            "r/free",
            FULL_TEXT["Unlicense"].replace("public ", "public\n"),
            "Unlicense",
            "header",
        ),
        (
            "r/talk",
            f"{before}\n\nA driving license is needed,\nand permission.\n\n{after}",
            "MIT",
            "inherited",
        ),
        ("r/unclosed", "license " + "a/* <!-- " * 50_000, "MIT", "inherited"),
    ]
    result = scan_licenses(
        files(spark, [(None, path, text) for path, text, *_ in cases])
    )
    assert collect_row_counts(result, "path", "license", "origin") == Counter(
        (path, *expected_values) for path, _, *expected_values in cases
    )


def test_empty_table(spark):
    assert scan_licenses(files(spark, [])).isEmpty()


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [(f"L{n % 4}", random_text(n, 15, "ab")) for n in range(8)]
    passages = [(n, random_text(100 + n, 25, "ab")) for n in range(20)]

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        licenses_by_term = {
            term: {
                name
                for name, template_text in templates
                if term in count_terms(template_text)
            }
            for term in count_terms(text)
        }
        idf = {
            term: math.log(1 + 4 / (len(names) or 1))
            for term, names in licenses_by_term.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    result = match_templates(
        table(spark, passages, passage=pa.int64(), text=pa.string()),
        table(spark, templates, license=pa.string(), text=pa.string()),
    )
    assert_native_plan(result)
    matches = result.collect()
    assert len(matches) == len(passages)
    for row in matches:
        passage_vector = vectorize(passages[row.passage][1])
        cosine, name = max(
            (
                sum(passage_vector.get(t, 0) * w for t, w in vectorize(text).items()),
                name,
            )
            for name, text in templates
        )
        assert (row.license, row.similarity) == (name, pytest.approx(cosine, abs=1e-6))


# These notices use real-world wording that differs from the templates.
GPL_HEADER = """# This file is part of Quillpress.
#
# Quillpress is free software; you can redistribute it and/or modify it under
# the terms of the GNU General Public License as published by the Free Software
# Foundation; either version {}, or (at your option) any later version.
#
# Quillpress is distributed in the hope that it will be useful, but WITHOUT ANY
# WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR
# A PARTICULAR PURPOSE.  See the GNU General Public License for more details.
"""
MIT_NOTICE = as_comment(
    FULL_TEXT["MIT"].replace("the authors or copyright\nholders", "Quill Works")
)
BSD_TERMS = (
    FULL_TEXT["BSD-2-Clause"].replace("the copyright holders", "Quill Works").upper()
)


def test_reports_all_licenses_and_unknown_license_blocks_inheritance(spark):
    cases = {
        "r/MIT-LICENSE": (MIT_NOTICE, "MIT"),
        "r/plain.c": ("", "MIT"),
        "r/both.c": (f"{GPL_HEADER.format(3)}\n{MIT_NOTICE}", "GPL-3.0 AND MIT"),
        "r/old.c": (GPL_HEADER.format(1), "GPL-1.0"),
        "r/future.c": (GPL_HEADER.format(7), "NOASSERTION"),
        "r/kernel.h": (
            "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */",
            "GPL-2.0",
        ),
        "r/choice.rs": (
            "// SPDX-License-Identifier: (LGPL-2.1-or-later OR apache-2.0)",
            "Apache-2.0 AND LGPL-2.1",
        ),
        "r/eclipse.java": ("// SPDX-License-Identifier: EPL-2.0", "NOASSERTION"),
        "r/mixed.html": (
            "<!-- SPDX-License-Identifier: BUSL-1.1 AND GPL-3.0+-->",
            "GPL-3.0 AND NOASSERTION",
        ),
        "s/LICENSE": (
            f"{GPL_HEADER.format(3).replace('#', '')}\n\n{BSD_TERMS}",
            "BSD-2-Clause AND GPL-3.0",
        ),
        "s/a.c": ("", "BSD-2-Clause AND GPL-3.0"),
        "t/LICENSE.MIT": (MIT_NOTICE, "MIT"),
        "t/a.c": ("", "MIT"),
    }
    system_licenses = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "CC0-1.0": "CC0-1.0",
        "GPL-1": "GPL-1.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
        "LGPL-2.1": "LGPL-2.1",
        "LGPL-3": "LGPL-3.0",
        "MPL-1.1": "MPL-1.1",
        "MPL-2.0": "MPL-2.0",
        "Artistic": "NOASSERTION",
        "GFDL-1.3": "NOASSERTION",
    }
    for path in Path("/usr/share/common-licenses").glob(
        "*"
    ):  # Full license texts, if installed on this system
        if path.name in system_licenses:
            cases[f"{path.name}/COPYING"] = path.read_text(), system_licenses[path.name]
    result = scan_licenses(
        files(spark, [(None, path, text) for path, (text, _) in cases.items()])
    )
    assert dict(result.select("path", "license").collect()) == {
        path: name for path, (_, name) in cases.items()
    }


def test_matches_non_english_templates_and_reports_ties(spark):
    license_text = "Dieses Werk darf frei vervielfältigt und weitergegeben werden."
    templates = table(
        spark,
        [("Frei", license_text), ("Auch-Frei", license_text)],
        license=pa.string(),
        text=pa.string(),
    )
    rows = [
        (1, "a/x.txt", f"{random_text(1, 50)}\n{license_text.upper()}\n"),
        (2, "b/LICENSE", license_text),
        (3, "c/y.txt", "frei"),
    ]
    result = scan_licenses(files(spark, rows), templates).select("doc_id", "license")
    assert dict(result.collect()) == {
        1: "Auch-Frei AND Frei",
        2: "Auch-Frei AND Frei",
        3: None,
    }
