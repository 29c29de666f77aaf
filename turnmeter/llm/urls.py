"""URL allowlists and blocklists.

A rule has a host and a path. It matches URLs on that host or its subdomains whose path starts with the rule's
path. Each URL therefore has a few candidate keys, each a host suffix plus a path prefix, and a rule matches if its
key is among them. Bloom filter cascades over all keys in the corpus test membership exactly during the scan.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.llm.bloom import MAX_CASCADE_BYTES, CascadeTooLargeError, build_cascade
from turnmeter.llm.columns import (
    ascii_lower,
    nested_literal,
    create_literal_df,
    unique_column_name,
)
from turnmeter.operators.joins import salted_lookup_join
from turnmeter.operators.reuse import with_pushdown_barrier, materialize

ALLOW, BLOCK = "allow", "block"
# A rule's shape is its (host label count, path length) pair. Each URL has one candidate key per shape.
MAX_RULE_SHAPES = 100_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for ``apply_url_rules`` from a small list of (verdict, host, path) tuples."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return create_literal_df(spark, rows, "verdict: string, host: string, path: string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` (or null) and its ``verdict`` (or ``default``).

    The host follows the first ``://``, with ASCII letters lowercased, and the path ends before ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``. Rows are evaluated independently, and existing columns with the
    added names are replaced. ``pages`` must not change until the result has been read.

    ``rules`` has ``verdict``, ``host`` and ``path``. A null path is treated as empty and matches every path, a rule
    without a host is ignored, and a rule blocks unless all its rows say ``allow``. Ties on length go to the rule
    with the longer host. Matching falls back to a join only if a cascade would exceed ``max_bytes``.
    """
    unique_rules = _deduplicate_rules(rules)
    shapes = [
        row.asDict()
        for row in unique_rules.select("labels", "length")
        .distinct()
        .take(MAX_RULE_SHAPES + 1)
    ]
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(f"the rules have more than {MAX_RULE_SHAPES} shapes")
    url_or_empty = F.coalesce(F.col(url), F.lit(""))
    host, path = (
        F.regexp_extract(url_or_empty, _HOST_AND_PATH, group) for group in (1, 2)
    )
    # The barrier's generator prevents the optimizer from reparsing the URL for each candidate key.
    parts_column = unique_column_name(pages, "_parts")
    parsed = with_pushdown_barrier(
        pages,
        parts_column,
        F.struct(ascii_lower(host).alias("host"), path.alias("path")),
    )
    keys = _candidate_rule_keys(F.col(parts_column), shapes)
    try:
        with_rule = _match_rules_by_cascades(parsed, keys, unique_rules, max_bytes)
    except CascadeTooLargeError:
        with_rule = _match_rules_by_join(parsed, parts_column, keys, unique_rules)
    verdict = (
        F.when(F.col("rule").isNull(), default)
        .when(F.col("rule.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    output_columns = {
        "host": F.col(parts_column)["host"],
        "path": F.col(parts_column)["path"],
        "rule": F.col("rule.key"),
        "verdict": verdict,
    }
    return with_rule.withColumns(output_columns).drop(parts_column)


def _match_rules_by_cascades(
    parsed: DataFrame, keys: Column, rules: DataFrame, max_bytes: int
) -> DataFrame:
    """Match rules with two Bloom filter cascades: one tests whether a key is a rule, the other whether it blocks."""
    rule_cascade = build_cascade(
        rules, parsed.select(F.explode(keys).alias("key")), max_bytes
    )
    block_cascade = build_cascade(rules.filter("blocks"), rules, max_bytes)
    matching_keys = F.filter(keys, lambda key: rule_cascade.contains(key))
    longest_match = F.array_max(
        F.transform(
            matching_keys, lambda key: _rule_priority(key, block_cascade.contains(key))
        )
    )
    return with_pushdown_barrier(parsed, "rule", longest_match)


def _match_rules_by_join(
    parsed: DataFrame, parts_column: str, keys: Column, rules: DataFrame
) -> DataFrame:
    """Match rules by join when a cascade would be too large. Both joins are salted to handle hot hosts and URLs."""
    candidates = (
        parsed.select(parts_column)
        .distinct()
        .select(parts_column, F.explode(keys).alias("key"))
    )
    matches = salted_lookup_join(
        candidates, rules, "key", spread_by=parts_column
    ).dropna(subset="blocks")
    longest_matches = matches.groupBy(parts_column).agg(
        F.max(_rule_priority(F.col("key"), F.col("blocks"))).alias("rule")
    )
    packed = parsed.select(parts_column, F.struct("*").alias("row"))
    with_rule = salted_lookup_join(
        packed, longest_matches, parts_column, spread_by="row"
    )
    return with_rule.select(
        F.col("row").withField("rule", F.col("rule")).alias("row")
    ).select("row.*")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    path = F.when((path == "") | path.startswith("/"), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    shape = F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("length")
    grouped = rules.filter(F.col("host") != "").groupBy(
        F.concat(host, path).alias("key"), *shape
    )
    return materialize(
        grouped.agg(F.bool_or(~F.col("verdict").eqNullSafe(ALLOW)).alias("blocks"))
    )


def _candidate_rule_keys(url_parts: Column, shapes: list[dict]) -> Column:
    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", url_parts["host"], F.lit("."), -shape["labels"]
        )
        return F.concat(domain, F.left(url_parts["path"], shape["length"]))

    return F.transform(
        nested_literal(shapes, "array<struct<labels: int, length: int>>"), build_key
    )


def _rule_priority(key: Column, is_blocking: Column) -> Column:
    """Build a struct that orders rules by precedence, so that the maximum is the rule to apply."""
    lengths = F.length(key).alias("length"), F.length(
        F.substring_index(key, "/", 1)
    ).alias("host_length")
    return F.struct(*lengths, key.alias("key"), is_blocking.alias("blocks"))
