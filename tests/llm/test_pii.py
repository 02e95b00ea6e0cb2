"""All addresses, numbers and names in this module are synthetic test data."""

import random
import re

from pyspark.sql import functions as F

from gridtarn.llm.identifiers import find_identifier_spans
from gridtarn.llm.pii import find_personal_data
from gridtarn.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, frame, get_query_plan

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_spans(text):
    candidates = [
        (*match.span(), kind)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (span for span in candidates if is_valid(span[2], text[span[0] : span[1]])),
        key=lambda span: span[0],
    )


def collect_spans(findings):
    return {
        row.doc_id: [(s.kind, row.text[s.start : s.end]) for s in row.spans]
        for row in findings.spans().collect()
    }


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"a_@@..+- (é😀\n", "1", "25", "256", "0000"]
    fragments += ["4111111111111111", "1.2.3", "x@y.z", "+12 345", "00000000000001"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+378282246310005",
        "4111111111111111@x.y",
        "+1 2345678",
    ]
    actual = (
        documents(spark, enumerate(texts))
        .select(find_identifier_spans(F.col("text")))
        .collect()
    )
    expected = list(map(brute_force_spans, texts))
    assert all(
        sum(span[2] == kind for spans in expected for span in spans) > 50
        for kind in PII_PATTERNS
    )
    assert [list(map(tuple, row[0])) for row in actual] == expected


def test_patterns_induced_from_seeds_discover_new_identifiers_iteratively(spark):
    local_numbers = [f"555-01{number:02}" for number in range(24)]
    texts = [
        f"{prose(n, 5)} Ring me at +1 202 555 0{100 + n} {prose(n + 1, 5)}"
        for n in range(120)
    ]
    for n, number in enumerate(local_numbers):
        texts.append(
            f"Ring me at {number}, {prose(n, 4)} Desk line: {number} {prose(n + 50, 3)}"
        )
    texts += [
        f"{prose(n, 3)} Invoice {700000 + n} {prose(n + 9, 3)}" for n in range(30)
    ]
    rows = [
        *enumerate(texts),
        (900, "Desk line: 77 88 99."),
        (901, "😀 (555-0100) and 555-0101"),
    ]
    rows.append((902, "Invoice 123456"))

    findings = find_personal_data(documents(spark, rows))
    spans_by_doc = collect_spans(findings)
    assert spans_by_doc[0] == [("phone", "+1 202 555 0100")]
    assert spans_by_doc[120] == [("phone", "555-0100")] * 2
    assert spans_by_doc[900] == [("phone", "77 88 99")]
    assert spans_by_doc[901] == [("phone", "555-0100"), ("phone", "555-0101")]
    assert spans_by_doc[150] == spans_by_doc[902] == []
    assert {"me at _", "desk line _"} <= {
        row.pattern for row in findings.patterns.collect()
    }
    assert {row.value for row in findings.discovered.collect()} == {
        *local_numbers,
        "77 88 99",
    }
    assert (
        collect_spans(find_personal_data(documents(spark, rows), max_passes=1))[900]
        == []
    )


def test_discovery_runs_to_convergence_and_warns_at_max_passes(spark, caplog):
    # Each "Gate X" pattern is accepted only once the group it shares with the previous one is known, so each pass adds one group.
    shared_badges = [f"ZX9{n:03}" for n in range(30)]
    groups = [[f"ZX{i}{n:03}" for n in range(10)] for i in range(7)]
    texts = [
        f"Gate {'ABCDEF'[i]} {value}"
        for i in range(6)
        for value in shared_badges + groups[i] + groups[i + 1]
    ]
    input_df = documents(spark, enumerate(texts))
    seeds_df = frame(
        spark,
        "value string, kind string",
        [(value, "badge") for value in shared_badges + groups[0]],
    )

    assert {
        row.value for row in find_personal_data(input_df, seeds_df).discovered.collect()
    } == set(shared_badges).union(*groups)
    assert "still growing" not in caplog.text
    assert find_personal_data(input_df, seeds_df, max_passes=1).discovered.count() == 50
    assert "still growing" in caplog.text


def test_known_values_seed_new_pii_types_and_duplicates_add_no_support(
    spark, as_if_large
):
    rows = [(n, f"Badge number ZX{4000 + n} was issued") for n in range(12)]
    rows += [(20, "Write to kim@example.com")] * 50 + [(21, "Write to Room4711")]
    seeds_df = frame(
        spark,
        "value string, kind string",
        [*((f"ZX{4000 + n}", "badge") for n in range(11)), (None, "x")],
    )
    spans_by_doc = collect_spans(find_personal_data(documents(spark, rows), seeds_df))
    assert (spans_by_doc[0], spans_by_doc[11], spans_by_doc[21]) == (
        [("badge", "ZX4000")],
        [("badge", "ZX4011")],
        [],
    )


def test_redaction_keeps_all_rows_and_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\ufeff😀 kim@example.com\ufeff, 10.0.0.1"),
        (4, "+378282246310005 é"),
    ]
    rows += [(5, "In 2024."), (None, "10.0.0.1"), (None, "10.0.0.1")]
    input_df = add_conflicting_columns(documents(spark, rows), "spans", "text_key")
    redacted_df = find_personal_data(input_df).redacted()
    expected = [
        (1, None),
        (2, ""),
        (3, "\ufeff😀 [EMAIL]\ufeff, [IP]"),
        (4, "[PHONE] é"),
        (5, "In 2024."),
    ]
    assert redacted_df.columns == input_df.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        expected + [(None, "[IP]")] * 2
    )
    assert_conflicting_columns_preserved(
        redacted_df.first().asDict(), "spans", "text_key"
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(redacted_df))


def test_long_texts_avoid_quadratic_time_and_stack_overflow(spark):
    non_matching_texts = [
        "a" * 500_000 + " @",
        "7" * 500_000 + ".",
        "1 " * 200_000,
        "+1" + " " * 300_000,
        "1" + "." * 300_000,
    ]
    texts = [*non_matching_texts, "x@y" + ".z" * 100_000, "é 10.0.0.1 " * 20_000]
    redacted = dict(
        find_personal_data(documents(spark, enumerate(texts))).redacted().collect()
    )
    assert redacted == dict(
        enumerate([*non_matching_texts, "[EMAIL]", "é [IP] " * 20_000])
    )


def test_pii_detection_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).spans().collect() == []


def test_recognised_identifiers_are_redacted_without_shuffling_texts(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    redacted_df = find_personal_data(
        documents(spark, [(n, f"From 10.0.0.{n}") for n in range(200)])
    ).redacted()
    assert "hashpartitioning" not in get_query_plan(redacted_df)
    assert to_multiset(redacted_df.select("text")) == {("From [IP]",): 200}
