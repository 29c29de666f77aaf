"""Tests for URL allow/block rules. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.rows import collect_tuples
from turnmeter import plain_sql
from turnmeter.llm import bloom, queries, urls

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string()}


def test_url_verdicts_match_sql_without_joins_or_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(verdicts_df, data_dir, plain_sql.load_statement("url_verdicts"))
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|Python|Arrow|html", plan)


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr(
        "string(id % 40000) as key", "id % 40000 % 9 = 0 as listed"
    )
    cascade = bloom.build_cascade(universe_df.filter("listed").distinct(), universe_df)

    def count_errors(levels: tuple) -> int:
        return universe_df.filter(
            bloom.BloomCascade(levels).contains(F.col("key")) != F.col("listed")
        ).count()

    assert len(cascade.levels) > 3 and count_errors(
        cascade.levels[:1]
    ) > 0 == count_errors(cascade.levels)
    assert sum(64 * len(level.words) for level in cascade.levels) < 16 * 40_000 / 9
    with pytest.raises(ValueError, match="more than 100 bytes"):
        bloom.build_cascade(
            universe_df.filter("listed").distinct(), universe_df, max_bytes=100
        )


@pytest.mark.parametrize(
    "max_bytes", [bloom.MAX_CASCADE_BYTES, 0], ids=["cascade", "list too large"]
)
def test_edge_case_urls_use_longest_matching_rule(spark, max_bytes):
    long_host = "a." * 50_000 + "com"
    long_path = "/fr/" + "b/" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        (
            "HTTP://É.Example.ORG/es/a#b?c",
            "É.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        ("://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "x://example.org/en/12\n?u=y://com/fr/",
            "example.org",
            "/en/12\n",
            "example.org/en/1",
            "block",
        ),
        ("x://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://com/de/", "com", "/de/", "com/de/", "block"),
        ("x://com/de/", "com", "/de/", "com/de/", "block"),
        ("x://example.com/de", "example.com", "/de", None, "allow"),
        (f"x://{long_host}{long_path}", long_host, long_path, "com/fr/", "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [(None, url) for url, *_ in cases])
    )
    verdicts_df = urls.apply_url_rules(
        pages_df, urls.build_rule_table(spark, queries.URL_RULES), max_bytes=max_bytes
    )
    assert sorted(
        collect_tuples(verdicts_df, "url", "host", "path", "rule", "verdict"), key=str
    ) == sorted(cases, key=str)
    assert set(collect_tuples(verdicts_df, "_parts", "key")) == {("mine", "mine")}


def test_handles_edge_case_rules(spark):
    rules = [
        ("allow", "Both.example", None),
        ("block", "both.example", ""),
        ("block", None, "/"),
        ("block", "example", "abc"),
        ("allow", "ab.example", "/"),
    ]
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        list(
            enumerate(
                ["x://both.example", "x://ab.example/abc", "x://other.example/", None]
            )
        ),
    )
    rules_df = urls.build_rule_table(spark, rules)
    assert collect_tuples(
        urls.apply_url_rules(pages_df, rules_df, default=urls.BLOCK),
        "page_id",
        "rule",
        "verdict",
    ) == [
        (0, "both.example", "block"),
        (1, "ab.example/", "allow"),
        (2, None, "block"),
        (3, None, "block"),
    ]
    assert (
        collect_tuples(
            urls.apply_url_rules(pages_df, urls.build_rule_table(spark, [])),
            "rule",
            "verdict",
        )
        == [(None, "allow")] * 4
    )
    assert not urls.apply_url_rules(pages_df.limit(0), rules_df).collect()
