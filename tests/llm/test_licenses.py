"""Test license scanning on a synthetic source tree, and cosine similarity against hand-computed values."""

import re
from math import hypot, log
from textwrap import fill, indent

import pytest

from pitchmart.llm.license_templates import RIGHTS_RESERVED, LICENSE_TEXTS
from pitchmart.llm.licenses import scan_licenses, template_similarities
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Copyright (c) 2020 Quill and Ink Ltd. All rights reserved. Licensed under the MIT licence.": "MIT",
    "Copyright 2020 Quill and Ink Ltd. All rights reserved.": RIGHTS_RESERVED,
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "This project is licensed under the GPLv2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "She lost her driving license near MIT and asked for permission to walk home.": None,
}


def test_detects_notices_regardless_of_wrapping_and_position(spark):
    headers = {
        indent(fill(text, 60), " * "): spdx_id
        for spdx_id, text in LICENSE_TEXTS.items()
    }
    cases = NOTICES | headers
    texts = [
        f"{generate_text(i, 3000 * (i % 2))}\n{notice}\n{generate_text(i, 99)}"
        for i, notice in enumerate(cases)
    ]
    result_df = scan_licenses(
        create_df(
            spark,
            FILES_SCHEMA,
            [(i, "r", f"{i}.c", text) for i, text in enumerate(texts)],
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(
        enumerate(cases.values())
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_files_inherit_from_nearest_license_file(spark):
    source_tree = [
        (
            "a",
            "LICENSE",
            "Copyright 2021 Quill\n\n" + LICENSE_TEXTS["MIT"],
            "MIT",
            "own",
            "LICENSE",
        ),
        ("a", "src/deep/main.c", None, "MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", "pass", "MIT", "inherited", "LICENSE"),
        ("a", "src/own.c", LICENSE_TEXTS["MPL-2.0"], "MPL-2.0", "own", "src/own.c"),
        ("a", None, "", "MIT", "inherited", "LICENSE"),
        ("a", "lib/COPYING", LICENSE_TEXTS["GPL-3.0"], "GPL-3.0", "own", "lib/COPYING"),
        (
            "a",
            "lib/licence.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "own",
            "lib/licence.txt",
        ),
        ("a", "./lib//x/y.c", "y", "GPL-3.0", "inherited", "lib/COPYING"),
        ("a", "library/z.c", "z", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "odd/LICENSE.md",
            "Ask us first.",
            "NOASSERTION",
            "own",
            "odd/LICENSE.md",
        ),
        ("a", "odd/w.c", "w", "NOASSERTION", "inherited", "odd/LICENSE.md"),
        ("b", "src/main.c", "m", None, None, None),
        (None, "LICENSE", LICENSE_TEXTS["ISC"], "ISC", "own", "LICENSE"),
    ]
    rows = [(i, *row) for i, row in enumerate(source_tree)]
    rows += [
        (doc_id, None, "same", text, "ISC", "inherited", "LICENSE")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    files_df = create_df(spark, FILES_SCHEMA, [row[:4] for row in rows]).selectExpr(
        "*", *[f"1 AS `{name}`" for name in CONFLICTING_COLUMNS]
    )
    assert_same_rows(
        scan_licenses(files_df).drop("similarity").collect(),
        [row[:3] + row[4:] for row in rows],
    )


def test_cosine_similarity_uses_tf_idf_weights(spark):
    passages_df = create_df(spark, "passage int, text string", [(1, "Red red fox")])
    shared_idf = log(2)
    rare_idf = log(3)
    repeated_tf = 1 + log(2)
    norm_product = hypot(
        repeated_tf * shared_idf, rare_idf, rare_idf, rare_idf
    ) * hypot(shared_idf, rare_idf, rare_idf)
    assert collect_sorted_rows(
        template_similarities(passages_df, [("A", "red fox"), ("B", "red hen")])
    ) == [
        (
            1,
            "A",
            pytest.approx(
                (repeated_tf * shared_idf**2 + 2 * rare_idf**2) / norm_product
            ),
        ),
        (1, "B", pytest.approx(repeated_tf * shared_idf**2 / norm_product)),
    ]
