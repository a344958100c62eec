"""Licence scanning tests. All repositories and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

from skyloom.llm import licences, queries
from skyloom.llm.licence_templates import (
    FULL_TEXTS,
    HEADERS,
    ALL_RIGHTS_RESERVED,
    UNKNOWN,
    read_templates,
    build_standard_templates,
)
from skyloom.llm.licences import scan_licences
from tests.llm.plain_licences import ReferenceLicenceScanner
from tests.llm.support import physical_plan, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df, read_records

FILES_SCHEMA = "repo string, path string, text string"
MIT = f"MIT License\n\nCopyright (c) 2031 Ann Example\n\n{HEADERS['MIT']}"


def format_as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(" ".join(text.split())), " * ")


def test_detects_licence_notices(spark):
    cases = {
        f"/* Copyright 2031 Bo Example\n *\n{format_as_comment(text)}\n */\n\nint main;": licence
        for licence, text in HEADERS.items()
    }
    cases |= {
        f"# All rights reserved.\n#\n{format_as_comment(HEADERS['BSD-3-Clause'])}": "BSD-3-Clause",
        "Copyright © 2031 Cy Example. All rights reserved.": ALL_RIGHTS_RESERVED,
        "// SPDX-License-Identifier: MPL-2.0\nlet x = 1": "MPL-2.0",
        "This project is licenced under the MIT Licence.": "MIT",
        "Licensed under the Frobnication License.": None,
        "She kept her driving license under the seat.": None,
        f"{generate_text(random.Random(1), 200_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    files_df = make_df(
        spark, FILES_SCHEMA, [("r", f"{n}.c", text) for n, text in enumerate(cases)]
    )
    scanned_df = scan_licences(files_df)
    assert not re.search("Python|Arrow|Pandas", physical_plan(scanned_df))
    expected = [(f"{n}.c", licence) for n, licence in enumerate(cases.values())]
    assert_same_rows(scanned_df.select("path", "licence"), expected)


def test_detects_notices_without_standard_phrasing_or_after_copyright_holder(spark):
    cases = {
        "Available under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "A photo\nCC BY-SA 4.0\nof a hill": "CC-BY-SA-4.0",
        "(c) 2020 Acme | Released under the MIT License": "MIT",
        "Copyright 2019-2021 Acme Software Works, licensed under the ISC License": "ISC",
        "© 2020 Ann Example and Bo Example All rights reserved": ALL_RIGHTS_RESERVED,
        "Copyright 2020 The Apache Trail Club": None,
        "Wir fahren mit dem Zug": None,
    }
    files_df = make_df(
        spark, FILES_SCHEMA, [("r", f"{n}.c", text) for n, text in enumerate(cases)]
    )
    expected = [(f"{n}.c", licence) for n, licence in enumerate(cases.values())]
    assert_same_rows(scan_licences(files_df).select("path", "licence"), expected)


def test_notice_must_name_exact_licence_variant(spark):
    cc_notice = (
        "This work is licensed under a Creative Commons {} 4.0 International License"
    )
    cases = {
        "29 June 2007": None,
        "Version 1.1": None,
        "Changes\n\nVersion 2.0\n\nFaster.": None,
        cc_notice.format("Attribution-NoDerivatives"): "CC-BY-ND-4.0",
        cc_notice.format("Attribution Non-Commercial"): "CC-BY-NC-4.0",
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-ND 2.5": UNKNOWN,
        "Distributed under the terms of the BSD 4-Clause License": UNKNOWN,
        "Distributed under the terms of the MIT License, noncommercial": UNKNOWN,
    }
    rows = [("r", f"{n}.md", text) for n, text in enumerate(cases)] + [
        ("r", "LICENSE", MIT)
    ]
    expected = [(path, cases.get(text) or "MIT") for _, path, text in rows]
    scanned_df = scan_licences(make_df(spark, FILES_SCHEMA, rows))
    assert_same_rows(scanned_df.select("path", "licence"), expected)
    assert scanned_df.where("licence_origin = 'inherited'").count() == 3


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(3)
    templates = build_standard_templates(spark).collect()

    def generate_noisy_notice() -> str:
        """Corrupt a random template so that it scores close to the similarity threshold."""
        words = (
            word for word in rng.choice(templates).text.split() if rng.random() < 0.85
        )
        return "".join(
            word + rng.choice([" "] * 12 + ["\n", " of ", " kato "]) for word in words
        )

    def generate_path(index: int) -> str:
        name = rng.choice(["LICENSE", "a", "b"])
        return "/".join([*rng.choices("xy", k=rng.randint(0, 4)), f"{name}.{index}"])

    texts = [
        "\n\n".join(generate_noisy_notice() for _ in range(i % 3)) for i in range(600)
    ]
    texts += [f"{generate_text(rng, 100_000)}\n\n{format_as_comment(HEADERS['ISC'])}"]
    rows = [(str(i % 20), generate_path(i), text) for i, text in enumerate(texts)]
    expected = ReferenceLicenceScanner(templates).verdicts(rows)
    assert {result[2] for result in expected} == {"own", "inherited", None}
    scanned_df = scan_licences(make_df(spark, FILES_SCHEMA, rows))
    assert_same_rows(
        scanned_df, [row[:2] + result for row, result in zip(rows, expected)], 1e-5
    )


def test_scans_full_corpus_but_materializes_under_one_percent(
    spark, data_dir, monkeypatch
):
    original_stored = licences.stored
    stored_char_counts = []

    def spy_stored(df):
        stored_df = original_stored(df)
        if "notices" in stored_df.columns:
            stored_char_counts.extend(
                stored_df.selectExpr("sum(length(array_join(notices, '')))").first()
            )
        return stored_df

    monkeypatch.setattr(licences, "stored", spy_stored)
    docs = read_records(data_dir, "documents")
    reference = ReferenceLicenceScanner(build_standard_templates(spark).collect())
    expected = [
        (doc["doc_id"], *(reference.own(doc["text"]) or [None] * 4)[2:]) for doc in docs
    ]
    assert_same_rows(queries.stated_licences(spark, data_dir), expected, 1e-5)
    assert 0 < sum(stored_char_counts) < 0.01 * sum(len(doc["text"]) for doc in docs)


def test_detects_custom_template_notices_in_any_file(spark):
    templates_df = make_df(
        spark, "licence string, text string", [("A", "do as you like"), ("B", "ask")]
    )
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [("r", "a.c", "int a;\n// Do as you like!"), ("r", "b.c", "you")],
    )
    scanned_df = scan_licences(files_df, templates_df).select("path", "licence")
    assert_same_rows(scanned_df, [("a.c", "A"), ("b.c", None)])


def test_distinguishes_versions_without_inferring_missing_ones(spark):
    terms = generate_text(random.Random(2), 900)
    body = f"\n\n Copyright 2031 Di Example\n All rights reserved.\n\n{terms}"
    cases = {
        f"  GNU GENERAL PUBLIC LICENSE\n    Version 2, June 1991{body}": "GPL-2.0",
        f"  GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007{body}": "GPL-3.0",
        f"GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999{body}": "LGPL-2.1",
        f"MOZILLA PUBLIC LICENSE\n  Version 1.1{body}": "MPL-1.1",
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal{body}": "CC0-1.0",
        f"Licensed under the GNU General Public License.{body}": "LicenseRef-GPL",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
    }
    cases |= {
        re.sub(r"(?<=[.:])\s", "\n\n* ", text).replace(
            "the copyright holder", "Di Example"
        ): name
        for name, text in FULL_TEXTS.items()
    }
    files_df = make_df(
        spark, FILES_SCHEMA, [(str(n), "COPYING", text) for n, text in enumerate(cases)]
    )
    expected = [(str(n), licence) for n, licence in enumerate(cases.values())]
    assert_same_rows(scan_licences(files_df).select("repo", "licence"), expected)


def test_similarity_matches_tf_idf_cosine(spark, tmp_path):
    templates = {
        "A": "copy it freely and copy it often",
        "B": "never copy it",
        "C": "ask first",
    }
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    doc_freq = Counter(
        term for text in templates.values() for term in count_terms(text)
    )

    def vectorize(text: str) -> Counter:
        idf = {
            term: 1 + math.log(4 / (1 + doc_freq[term])) for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def cosine(a: str, b: str) -> float:
        return sum(weight * vectorize(b)[term] for term, weight in vectorize(a).items())

    texts = ["copy it freely", "please never ever copy it", "ask first ask twice"]
    files_df = make_df(spark, FILES_SCHEMA, [(text, "COPYING", text) for text in texts])
    scanned_df = scan_licences(
        files_df, read_templates(spark, str(tmp_path)), min_similarity=0.1
    )
    expected = [
        (a, *max((cosine(a, b), name) for name, b in templates.items())) for a in texts
    ]
    assert_same_rows(scanned_df.select("repo", "similarity", "licence"), expected, 1e-6)


def test_inherits_from_nearest_licence_file(spark):
    apache = "Licensed under the Apache License, Version 2.0"
    isc = HEADERS["ISC"]
    cases = [
        ("r", "LICENSE", MIT, "MIT", "own", "LICENSE"),
        ("r", "./src//a.c", None, "MIT", "inherited", "LICENSE"),
        ("r", "src/b.c", apache, "Apache-2.0", "own", "src/b.c"),
        ("r", "src/LICENSE.md", "to do", "MIT", "inherited", "LICENSE"),
        ("r", "lib/COPYING", isc, "ISC", "own", "lib/COPYING"),
        ("r", "lib/licence-2", apache, "Apache-2.0", "own", "lib/licence-2"),
        *[("r", "lib/x/y/c.c", "", "Apache-2.0", "inherited", "lib/licence-2")] * 2,
        ("r", "library/d.c", "", "MIT", "inherited", "LICENSE"),
        ("r", None, "", None, None, None),
        ("r", None, isc, "ISC", "own", None),
        ("other", "lib/e.c", "", None, None, None),
        (None, "LICENSE", isc, "ISC", "own", "LICENSE"),
        (None, "f.c", "", "ISC", "inherited", "LICENSE"),
    ]
    files_df = add_conflicting_columns(
        make_df(spark, FILES_SCHEMA, [case[:3] for case in cases]), "licence", "own"
    )
    scanned_df = scan_licences(
        files_df, keep=["own", "repo", "path", "text", "licence"]
    )
    assert_same_rows(scanned_df.drop("similarity"), [("mine", *case) for case in cases])


def test_empty_input_with_no_passthrough_columns(spark):
    assert scan_licences(make_df(spark, FILES_SCHEMA, []), keep=[]).count() == 0
