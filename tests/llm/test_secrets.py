"""Every credential here is made up for the test."""

import random
import re

from skyloom.llm.secrets import scan_secrets
from tests.llm.support import documents, physical_plan, add_conflicting_columns
from tests.support import assert_same_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "TEST" * 4
FAKE_SECRET_KEY = "MadeUp0" * 5


def collect_findings(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    findings = dict(
        scan_secrets(documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [(f.kind, text[f.start : f.end]) for f in findings[i]]
        for i, text in enumerate(texts)
    ]


def test_strong_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "𝄞",
        "AKIA",
        "ABCD1234",
    ]
    fragments += ["abcdef012345"] * 3 + ["token=", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {"assign": (assignment_pattern, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20)}
    rules["hex"] = ("[0-9a-f]+", 0, 24)
    expected = [
        (doc_id, kind, *match.span())
        for doc_id, text in enumerate(texts)
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)))
    assert not re.search("Python|Arrow|Pandas", physical_plan(scanned_df))
    findings_df = scanned_df.selectExpr("doc_id", "inline(findings)").where("strong")
    assert_same_rows(findings_df.select("doc_id", "kind", "start", "end"), expected)
    assert {kind for _, kind, *_ in expected} == set(rules)


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        f"only {FAKE_SECRET_KEY} here": [],
        "user=ann host=db.example.com": [],
        f"https://example.com/?id={FAKE_SECRET_KEY}": [],
        f"{'ab12' * 10} https://example.com": [("hex", "ab12" * 10)],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        "[a]\nuser=ann\n[b]\npwd=x1\nhost: db": [
            ("phrase", "pwd=x1"),
            ("endpoint", "host: db"),
        ],
        "login=bo password=abcdef": [
            ("account", "login=bo"),
            ("assign", "password=abcdef"),
        ],
        "password=ab ftp://example.org": [
            ("phrase", "password=ab"),
            ("endpoint", "ftp://example.org"),
        ],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_splits_connection_strings_and_requests_into_components(spark):
    cases = {
        "𝄞 postgres://ann:made:up@db.example.com/shop": [
            ("account", "ann"),
            ("phrase", "made:up"),
            ("endpoint", "db.example.com/shop"),
        ],
        "redis://:madeup@cache:6379": [
            ("phrase", "madeup"),
            ("endpoint", "cache:6379"),
        ],
        "ssh://git@example.com:22/repo": [],
        "https://example.com:8080/?to=ann@example.com at 12:30@home": [],
        "-H 'Authorization: Bearer madeup' https://example.com": [
            ("phrase", "Authorization: Bearer madeup"),
            ("endpoint", "https://example.com"),
        ],
        "the bearer of basic news at https://example.com": [],
        "AccountName=shop;AccountKey=madeup==": [
            ("account", "AccountName=shop"),
            ("phrase", "AccountKey=madeup=="),
        ],
        "access_key_id = shop\nsecret_access_key = madeup": [
            ("account", "key_id = shop"),
            ("phrase", "access_key = madeup"),
        ],
        "secret_key = madeup": [],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_splits_connection_string_with_long_credentials(spark):
    components = [
        ("account", "u" * 1000),
        ("phrase", "p" * 1000),
        ("endpoint", "db.example.com"),
    ]
    assert collect_findings(
        spark, ["sql://{}:{}@{}".format(*dict(components).values())]
    ) == [components]


def test_linked_findings_match_brute_force_reference(spark):
    rng, texts, expected = random.Random(2), [], []
    roles = {
        "user=ann": "identifier",
        FAKE_ACCESS_KEY_ID: "identifier",
        "host=db": "endpoint",
    }
    roles |= dict.fromkeys(["pin=1", FAKE_SECRET_KEY, "token=madeup"], "secret")
    for doc_id in range(200):
        text, candidates = "", []
        for fragment in rng.choices([*roles, "\n\n", "𝄞" * 150], k=8):
            if fragment in roles:
                candidates.append(
                    (len(text), len(text + fragment), text.count("\n\n"), fragment)
                )
            text += fragment + " ." * rng.randint(1, 60) + " "
        texts.append(text)
        expected += [
            (doc_id, start, end)
            for start, end, scope, fragment in candidates
            if fragment in (FAKE_ACCESS_KEY_ID, "token=madeup")
            or any(
                scope == other_scope
                and (roles[fragment] == "secret") != (roles[other_fragment] == "secret")
                and max(other_start - end, start - other_end) <= 200
                for other_start, other_end, other_scope, other_fragment in candidates
            )
        ]
    findings_df = scan_secrets(documents(spark, enumerate(texts))).selectExpr(
        "*", "inline(findings)"
    )
    assert findings_df.where("not strong").count() > 200
    assert_same_rows(findings_df.select("doc_id", "start", "end"), expected)


def test_distance_threshold_is_exact_across_bin_boundaries(spark):
    cases = [
        (" " * indent + first + " " * gap + second, gap)
        for first, second in [("user=a", "pin=1"), ("pin=1", "user=a")]
        for indent in range(12)
        for gap in (1, 9, 10, 11, 19)
    ]
    findings = collect_findings(spark, [text for text, _ in cases], reach=10)
    assert [len(spans) for spans in findings] == [2 * (gap <= 10) for _, gap in cases]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, FAKE_ACCESS_KEY_ID),
        (3, FAKE_ACCESS_KEY_ID),
        (None, FAKE_ACCESS_KEY_ID),
        (None, "clean"),
    ]
    rows += [
        (4, "x " * 1_000_000 + FAKE_ACCESS_KEY_ID),
        (5, "user=a pin=1 " * 20_000),
        (6, "a" * 1_000_000),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "findings", "row", "matches"
    )
    scanned_df = scan_secrets(docs_df, keep=["doc_id", "row", "findings"])
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "row", "size(findings)"),
        [
            (doc_id, "mine", n)
            for (doc_id, _), n in zip(rows, [0, 0, 1, 1, 1, 0, 1, 40_000, 1])
        ],
    )
    assert scan_secrets(documents(spark, [])).count() == 0
    assert scan_secrets(documents(spark, rows[:2]), keep=[]).collect() == [([],), ([],)]
