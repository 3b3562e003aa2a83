"""Test seed PII detection against reference regexes, and bootstrapped identifier discovery.

All addresses, numbers and identifiers in these tests are synthetic.
"""

import hashlib
import random
import re

import pytest

from featuretide.llm import queries
from featuretide.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_colliding_columns,
    create_no_broadcast_session,
)

pytestmark = pytest.mark.overlapping


def extract_digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found):
    luhn_digits = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(extract_digits(found)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def seeds(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_detected_identifiers(found):
    return {
        (row.doc_id, row.text[span.start : span.end])
        for row in found.collect()
        for span in row.spans
        if span.kind == "identifier"
    }


def test_seeds_match_reference_regexes_on_adversarial_text(spark):
    fragments = [
        *"ab@@..-+ ()_%09\n\U0001f600",
        "a@b.c",
        "10.0.0.255",
        "256",
        "007",
        "+49 30 1234567",
    ]
    fragments += ["4111 1111 1111 1111", "378282246310005", "1.2.3.4"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    rows = [*enumerate(texts), *make_edge_case_rows("write to ann@mail.example")]
    detected_df = find_personal_data(
        with_colliding_columns(documents(spark, rows)), BootstrapSettings(iterations=1)
    )
    assert detected_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    actual = [
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind != "identifier"),
        )
        for row in detected_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [(doc_id, seeds(text)) for doc_id, text in rows]
    )


def test_very_long_texts_are_fully_scanned(spark):
    prefixes = [
        "a" * 300_000,
        "1 " * 100_000,
        "x@y" + ".z" * 50_000,
        "a." * 100_000,
        "7" * 100_000,
    ]
    rows = [
        *enumerate(f"{prefix} then 10.1.2.3" for prefix in prefixes),
        (9, "1.2.3.4, " * 20_000),
    ]
    texts = dict(
        mask_personal_data(
            documents(spark, rows), BootstrapSettings(min_support=9)
        ).collect()
    )
    assert all(texts[doc_id].endswith(" then [IP]") for doc_id in range(len(prefixes)))
    assert texts[2] == "[EMAIL] then [IP]" and texts[9] == "[IP], " * 20_000


@pytest.mark.parametrize("is_large", [False, True])
def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark, is_large):
    lines = [f"reach me at user{n}@mail.example" for n in range(8)]
    lines += [f"reach me at handle_{n}" for n in range(4)]
    lines += [f"my alias handle_{n}" for n in range(4)]
    lines += [
        "my alias zx-90417",
        "compare zx-90417",
        "order ab-12345",
        "reach me at home",
    ]
    lines += [f"the 10.0.0.{n}" for n in range(9)] + ["the model-t1000"]
    rows = [
        (n, f"{generate_text(n, 30)} {line} {generate_text(-n - 1, 30)}")
        for n, line in enumerate(lines)
    ]
    corpus_df = documents(
        create_no_broadcast_session(spark) if is_large else spark, rows
    )
    handles = {(8 + n, f"handle_{n % 4}") for n in range(8)}
    identifiers = collect_detected_identifiers(
        find_personal_data(corpus_df, BootstrapSettings(iterations=2))
    )
    assert identifiers == handles | {(16, "zx-90417"), (17, "zx-90417")}
    if not is_large:
        assert (
            collect_detected_identifiers(
                find_personal_data(corpus_df, BootstrapSettings(iterations=1))
            )
            == handles
        )


@pytest.mark.parametrize("is_passage", [False, True])
def test_duplicate_clean_text_does_not_suppress_patterns(spark, is_passage):
    emails = [f"user{n}@mail.example" for n in range(8)]
    lines = [f"reach me at {value}" for value in [*emails, "handle_0"]]
    lines += [f"{value} is mine" for value in [*emails, "handle_1"]]
    rows = [
        (n, f"{generate_text(n, 30)} {line} {generate_text(100 + n, 30)}")
        for n, line in enumerate(lines)
    ]
    for n in range(18, 27):
        context = generate_text(n if is_passage else 18, 30)
        rows.append((n, f"{context} reach me at home, the house is mine {context}"))
    detected_df = find_personal_data(
        documents(spark, rows), BootstrapSettings(iterations=1)
    )
    assert collect_detected_identifiers(detected_df) == {
        (8, "handle_0"),
        (17, "handle_1"),
    }


def test_duplicate_mentions_do_not_inflate_pattern_selectivity(spark):
    lines = [f"see user{n % 8}@mail.example" for n in range(200)] + ["see k_12345"]
    lines += [f"see {generate_text(n, 5)}" for n in range(30)]
    assert not collect_detected_identifiers(
        find_personal_data(documents(spark, enumerate(lines)))
    )


def test_duplicates_do_not_inflate_pattern_support(spark):
    rows = [(n, "contact ann@mail.example") for n in range(20)] + [
        (20, "contact k_12345")
    ]
    assert not collect_detected_identifiers(find_personal_data(documents(spark, rows)))


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "\U0001f600 ann@mail.example, 10.0.0.1.": "\U0001f600 [EMAIL], [IP].",
        "4111111111111111@10.0.0.1.example end": "[EMAIL] end",
        "+1 (202) 555-0143": "[PHONE]",
        "version 3.2": "version 3.2",
        "": "",
        None: None,
    }
    masked_df = mask_personal_data(
        with_colliding_columns(documents(spark, enumerate(cases)))
    )
    assert to_multiset(masked_df) == to_multiset(
        [(n, text, *COLLIDING_COLUMN_NAMES) for n, text in enumerate(cases.values())]
    )


def test_empty_input_returns_no_rows(spark):
    assert mask_personal_data(documents(spark, [])).count() == 0


def test_query_reports_seed_spans_without_python_udfs(spark, small_data):
    report_df = queries.personal_data_spans(spark, small_data)
    expected = []
    for doc_id, text in read_rows(small_data, "documents", "doc_id", "text"):
        serialized_spans = ",".join("%s:%d:%d" % span for span in seeds(text))
        counts = [
            serialized_spans.count(f"{pii_type}:") for pii_type in REFERENCE_PII_FORMATS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_multiset(report_df) == to_multiset(expected)
    assert not re.search(
        "Python|Pandas|Arrow", report_df._jdf.queryExecution().toString()
    )
