import random
import re

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import (
    SAMPLE_SCALE,
    uses_python_worker,
    run_reference_query_on_sample,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path, settings
from tillstar.llm.queries import url_verdicts
from tillstar.llm.urls import classify_urls
from tillstar.session import create_local_df

RULES_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(spark, urls, rules, **options):
    pages_df = create_local_df(spark, [(url,) for url in urls], "url string")
    return classify_urls(
        pages_df, create_local_df(spark, rules, RULES_SCHEMA), **options
    )


def test_sample_verdicts_match_reference_query_without_python_worker(spark):
    result_df = url_verdicts(spark, get_dataset_path(SAMPLE_SCALE))
    assert_rows_equal(result_df, run_reference_query_on_sample("pages", "url_verdicts"))
    assert not uses_python_worker(result_df)


def test_matches_brute_force_with_prefix_collisions_and_shuffle_join(spark):
    rng = random.Random(0)

    def generate_host_and_path(depth: int) -> tuple[str, str]:
        host = ".".join(
            [*rng.choices(["a", "b", "ab"], k=rng.randrange(depth)), "test"]
        )
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(1, depth + 1)))

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    expected = []
    for host, path in (generate_host_and_path(6) for _ in range(1500)):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matching_rules = [
            (len(h + p), verdict, h + p)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((f"https://{host}{path}?q", host, path, rule, verdict))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            apply_url_rules(
                spark,
                [url for url, *_ in expected],
                rules,
                default="block",
                prefix_bytes=1,
            ),
            expected,
        )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Example.ORG", None, "block"),
        ("test", "/a", "allow"),
        ("test", "/a", "block"),
        ("test", "/a", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "/", None),
        ("example.", "com", "block"),
    ]
    long_host = "a." * 50_000 + "test"
    long_path = "/a" * 100_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/a", "", "", None, "allow"),
        ("HTTP://WWW.EXAMPLE.org?x=/y", "www.example.org", "", "example.org", "block"),
        ("http://notexample.org/", "notexample.org", "/", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://É.test/A#://example.org", "É.test", "/A", None, "allow"),
        *[("://test/a\nb", "test", "/a\nb", "test/a", "block")] * 2,
        (f"http://{long_host}{long_path}", long_host, long_path, "test/a", "block"),
    ]
    assert_rows_equal(
        apply_url_rules(spark, [url for url, *_ in expected], rules), expected
    )


def test_handles_empty_tables_and_conflicting_columns(spark):
    assert apply_url_rules(spark, [], [("test", "/", "block")]).collect() == []
    pages_df = with_conflicting_columns(
        create_local_df(spark, [("http://test/",)], "url string"), "Verdict", "digest"
    )
    result_df = classify_urls(pages_df, create_local_df(spark, [], RULES_SCHEMA))
    assert_rows_equal(
        result_df.select("verdict", "rule", "digest", "`odd.name`"),
        [("allow", None, "theirs", "theirs")],
    )


def test_unknown_verdict_raises(spark):
    with pytest.raises(PySparkException, match=re.escape("Unknown verdict: deny")):
        apply_url_rules(spark, ["http://test/"], [("test", "/", "deny")]).collect()
