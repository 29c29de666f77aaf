"""Match each reply to the parent message it quotes.

Most replies quote a message in full and are matched on a single hash. The remaining quotations are compared
fragment by fragment with every message that could be their best match. Identical quotations are deduplicated,
so each is compared only once.

A message is identified by its ``origin``, a struct of its timestamp and id that also serves as the sort key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.llm.quotes import extract_index_fragments, extract_query_fragments
from turnmeter.operators.ordered import max_before, with_time_ordered_scans
from turnmeter.operators.reuse import materialize

# A common phrase in otherwise unmatched text is a false positive. A parent's score must therefore reach the
# weight of the unmatched quoted words, or of this many characters unique to the parent, whichever is lower.
CHANCE_MATCH_CHARS = 30

# Weights are fixed-point integers (millionths of a character), so their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000
_SEARCH_KEYS = ["quotation", "level"]
_TERM_KEYS = ["piece", "depth"]


def with_quotation_hashes(parsed: DataFrame) -> DataFrame:
    """Add ``quotation``, the hash of all quoted text in a message, and ``quoted_as``.

    ``quoted_as`` holds, for each level, the ``quotation`` of a reply that quotes the full message down to that level.
    """

    def hash_levels(min_level: int, max_level: Column) -> Column:
        passages = F.filter(
            "passages", lambda passage: passage["level"].between(min_level, max_level)
        )
        return F.xxhash64(
            F.transform(
                passages,
                lambda passage: F.xxhash64(
                    passage["level"] - min_level, passage["passage"]
                ),
            )
        )

    levels = F.array_distinct("passages.level")
    quotation = F.when(F.col("_deepest") > 0, hash_levels(1, F.col("_deepest")))
    quoted_as = F.when(
        F.array_contains(levels, 0),
        F.transform(levels, lambda level: hash_levels(0, level)),
    )
    with_max_level = parsed.withColumn("_deepest", F.array_max(levels))
    return with_max_level.withColumns(
        {"quotation": quotation, "quoted_as": quoted_as}
    ).drop("_deepest")


def find_parents(parsed: DataFrame) -> DataFrame:
    """Return ``parent_id`` and ``quote_level`` per ``message_id`` and ``sent_at``.

    Expects the materialized output of ``with_quotation_hashes``.
    """
    messages = parsed.withColumn("origin", F.struct("sent_at", "message_id"))
    full_quote_hashes = messages.select(
        "origin", F.explode("quoted_as").alias("quotation")
    )
    candidates = full_quote_hashes.selectExpr(
        "*", "1 as level", "struct(0L as own, 0L as nested) as score"
    )
    matched = _match_best_earlier_candidate(
        messages.dropna(subset="quotation"), candidates
    )
    if not matched.filter("best is null").isEmpty():
        matched = _match_partial_quotes(matched, messages)
    parents = (
        matched.dropna(subset="best").groupBy("origin").agg(F.max("best").alias("best"))
    )
    return parents.selectExpr(
        "origin.*", "best.origin.message_id as parent_id", "-best.height as quote_level"
    )


def _match_best_earlier_candidate(
    replies: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find the ``best`` earlier candidate for each reply's quotation, using a scan that is linear in both inputs."""
    candidate = F.expr("struct(-level as height, score, origin) as offer")
    reply_rows = replies.select("quotation", "origin.*", F.lit(False).alias("is_offer"))
    candidate_rows = candidates.select(
        "quotation", "origin.*", F.lit(True).alias("is_offer"), candidate
    )
    combined = reply_rows.unionByName(candidate_rows, allowMissingColumns=True)
    # A message's reply row sorts before its candidate rows, which prevents self-matches.
    sort_keys = ["sent_at", "message_id", "is_offer"]
    matches = with_time_ordered_scans(
        combined, ["quotation"], sort_keys, best=max_before(F.col("offer"))
    ).filter("not is_offer")
    return materialize(
        matches.select(
            "quotation", F.struct("sent_at", "message_id").alias("origin"), "best"
        )
    )


def _match_partial_quotes(matched: DataFrame, messages: DataFrame) -> DataFrame:
    """Fill in ``best`` for replies that do not quote any message in full."""
    representatives = (
        matched.filter("best is null")
        .groupBy("quotation")
        .agg(F.min("origin").alias("origin"))
    )
    query_fragments = materialize(
        extract_query_fragments(
            messages.join(representatives, ["quotation", "origin"]), "quotation"
        ).distinct()
    )
    postings = extract_index_fragments(messages, "origin").join(
        query_fragments.select("piece").distinct(), "piece", "left_semi"
    )
    postings = materialize(postings.withColumnRenamed("level", "depth").distinct())
    for level_filter in ("level = 1", "level > 1"):
        unmatched = matched.filter("best is null")
        reply_ranges = unmatched.groupBy("quotation").agg(
            F.min("origin").alias("first"), F.max("origin").alias("last")
        )
        queries = materialize(
            query_fragments.filter(level_filter)
            .select(*_SEARCH_KEYS)
            .distinct()
            .join(reply_ranges, "quotation")
        )
        if not queries.isEmpty():
            candidates = _find_top_candidates(
                _build_query_terms(queries, query_fragments, postings), postings
            )
            matched = matched.dropna(subset="best").unionByName(
                _match_best_earlier_candidate(unmatched, candidates)
            )
    return matched


def _build_query_terms(
    queries: DataFrame, query_fragments: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the fragments expected in the source of a quotation's ``level``, with their ``depth`` and weights.

    ``needed`` is the minimum score that distinguishes the source message from a false positive.
    """
    fragments = queries.join(
        query_fragments.withColumnRenamed("level", "depth"), "quotation"
    )
    terms = fragments.withColumn("depth", F.col("depth") - F.col("level")).filter(
        "depth >= 0"
    )
    term_stats = postings.groupBy(*_TERM_KEYS).agg(
        F.count("*").alias("holders"), F.min("origin").alias("earliest")
    )
    weight = f"ceil(chars * {_WEIGHT_SCALE} / holders)"
    weights = {
        "own": F.expr(f"if(depth = 0, {weight}, 0)"),
        "nested": F.expr(f"if(depth > 0, {weight}, 0)"),
    }
    unmatched_weight = F.expr(
        f"if(depth = 0 and is_run and holders is null, floor(chars * {_WEIGHT_SCALE}), 0)"
    )
    min_score = F.least(
        F.sum(unmatched_weight).over(Window.partitionBy(*_SEARCH_KEYS)),
        F.lit(CHANCE_MATCH_CHARS * _WEIGHT_SCALE),
    )
    weighted_terms = terms.join(term_stats, _TERM_KEYS, "left").withColumns(
        {**weights, "needed": F.greatest(min_score, F.lit(1))}
    )
    return materialize(weighted_terms.dropna(subset="holders"))


def _find_top_candidates(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the ``score`` of every message that could be the best match for a reply with the quotation.

    Uses MaxScore (Turtle and Flood, 1995). Messages containing the rarest term set a threshold (``bar``). A message
    with only the most frequent terms, whose total weight is below it, cannot rank first, so their postings are skipped.
    """
    frequency_key = F.struct("holders", *_TERM_KEYS)
    rarest_terms = (
        terms.filter("earliest < first")
        .groupBy(*_SEARCH_KEYS, "first")
        .agg(
            F.min(frequency_key).alias("clue"),
            F.min_by("earliest", F.when(F.col("depth") == 0, frequency_key)).alias(
                "writer"
            ),
        )
    )
    rarest_postings = (
        rarest_terms.select(*_SEARCH_KEYS, "first", "clue.*")
        .join(postings, _TERM_KEYS)
        .filter("origin < first")
    )
    seed_candidates = rarest_postings.select(*_SEARCH_KEYS, "origin").union(
        rarest_terms.select(*_SEARCH_KEYS, "writer")
    )
    thresholds = (
        _score_candidates(seed_candidates, terms, postings)
        .groupBy(*_SEARCH_KEYS)
        .agg(F.max("score").alias("bar"))
    )

    cumulative_window = (
        Window.partitionBy(*_SEARCH_KEYS)
        .orderBy(frequency_key.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    upper_bound = F.struct(
        *(F.sum(name).over(cumulative_window).alias(name) for name in ("own", "nested"))
    )
    bounded_terms = terms.withColumn("reach", upper_bound).join(
        thresholds, _SEARCH_KEYS, "left"
    )
    essential_terms = bounded_terms.filter(
        "reach.own >= needed and (bar is null or reach >= bar)"
    )
    return _score_candidates(
        essential_terms.join(postings, _TERM_KEYS).filter("origin < last"),
        terms,
        postings,
    )


def _score_candidates(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compute each candidate's ``score``: the weight of matching terms in its own text, then in its quoted text."""
    candidate_terms = (
        candidates.select(*_SEARCH_KEYS, "origin").distinct().join(terms, _SEARCH_KEYS)
    )
    score = F.struct(F.sum("own").alias("own"), F.sum("nested").alias("nested"))
    grouped_matches = candidate_terms.join(
        postings, ["origin", *_TERM_KEYS], "left_semi"
    ).groupBy(*_SEARCH_KEYS, "origin", "needed")
    return grouped_matches.agg(score.alias("score")).filter("score.own >= needed")
