"""All hosts in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gridtarn.llm.digest_array import Segment, serialize_segment
from gridtarn.llm.queries import URL_RULES
from gridtarn.llm.url_filter import UrlFilter
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import frame, get_query_plan

RULE_SCHEMA = "host string, path string, verdict string"


def make_url_df(spark, urls):
    return frame(spark, "url string", [(url,) for url in urls])


def test_url_parsing_and_verdicts_match_known_examples(spark):
    expected = [
        (
            "https://A.Example.ORG/en/12?x=/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/es/#top",
            "example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/é?u=http://org/", "É.com", "/de/é", "com/de/", "block"),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "http://" + "a." * 100_000 + "com/de/",
            "a." * 100_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", None, None)),
    ]
    url_filter = UrlFilter.of(frame(spark, RULE_SCHEMA, URL_RULES))
    verdicts_df = url_filter.judge(
        add_conflicting_columns(
            make_url_df(spark, [row[0] for row in expected]), "best", "host"
        )
    )
    assert (
        list(
            map(
                tuple,
                verdicts_df.select("url", "host", "path", "rule", "verdict").collect(),
            )
        )
        == expected
    )
    assert_conflicting_columns_preserved(verdicts_df.first().asDict(), "best")
    assert (
        "Exchange" not in get_query_plan(verdicts_df)
        and url_filter.judge(make_url_df(spark, [])).collect() == []
    )


def test_multi_segment_index_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    url_parts = [generate_host_and_path() for _ in range(1000)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule).encode()), len(rule[0])),
            default=None,
        )
        expected.append(
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "block")
        )
    url_filter = UrlFilter.of(
        frame(
            spark, RULE_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
        ),
        segment_bytes=4000,
    )
    verdicts_df = url_filter.judge(
        make_url_df(spark, [f"http://{host}{path}" for host, path in url_parts]),
        default="block",
    )
    assert len(url_filter.index.files) > 3
    assert list(map(tuple, verdicts_df.select("rule", "verdict").collect())) == expected


def test_hash_collisions_are_resolved_by_stored_keys(tmp_path):
    entries = pa.table(
        {
            "digest": [7, -2, 7],
            "key": [b"b", b"c", b"a"],
            "value": [b"second", b"", b"first"],
        }
    )
    (tmp_path / "segment").write_bytes(serialize_segment(entries))
    matched_indices, values = Segment(str(tmp_path / "segment")).find(
        pa.array([b"b", b"x", b"a", b"c"]), np.array([7, 7, 7, -2])
    )
    assert dict(zip(matched_indices, values.to_pylist())) == {
        0: b"second",
        2: b"first",
        3: b"",
    }


def test_handles_edge_case_rules_and_rejects_invalid_rules(spark):
    urls_df = make_url_df(spark, ["http://x.net", "http://y.org/"])
    edge_case_rules = [
        ("NET", None, "allow"),
        ("net", "", "block"),
        ("net", "", "block"),
        (None, "/", "block"),
    ]
    assert [
        row.verdict
        for row in UrlFilter.of(frame(spark, RULE_SCHEMA, edge_case_rules))
        .judge(urls_df)
        .collect()
    ] == ["block", "allow"]
    assert [
        row.rule
        for row in UrlFilter.of(frame(spark, RULE_SCHEMA, [])).judge(urls_df).collect()
    ] == [None, None]
    for invalid_rule in (
        ("net", "/", None),
        ("net", "x", "block"),
        ("net/", "/", "block"),
    ):
        with pytest.raises(ValueError, match="a rule needs"):
            UrlFilter.of(frame(spark, RULE_SCHEMA, [invalid_rule]))
    with pytest.raises(ValueError, match="are allowed"):
        UrlFilter.of(frame(spark, RULE_SCHEMA, URL_RULES), max_bytes=10)
