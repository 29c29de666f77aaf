"""Parse plain-text messages in which quoted lines are prefixed with one ``>`` per quote level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.operators.reuse import with_pushdown_barrier

# Matches the end of an attribution line ("... wrote:") in English, German, French and Spanish.
ATTRIBUTION_PATTERN = r"(?:wrote|writes|schrieb[^:]{0,200}|a écrit|escribió)\s?:\s*$"
# Partial sentences are matched on shingles of this many words. Shorter ones form a single shingle.
SHINGLE_WORDS = 4

# Matches whitespace other than a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\h\r](?:[\h\r]+|(?<! ))"
_SENTENCE_END = r"[.!?] "
# Stripped from words, since a quotation trimmed at a word boundary often loses the adjacent punctuation.
_PUNCTUATION = ".,;:!?…()[]\"'"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quoted content from ``text`` and add the ``passages`` from all quote levels.

    Passages are the sentences of each paragraph, with no minimum length. Each has a quote ``level``, a ``passage``
    hash, ``chars`` and ``words``. Case, whitespace and line wrapping are normalized. Null text is treated
    as empty.
    """
    passages = F.flatten(
        F.transform(_split_paragraphs(F.col("lines")), _split_passages)
    )
    return (
        _with_lines(messages)
        .withColumns({"text": _unquoted_text(F.col("lines")), "passages": passages})
        .drop("lines")
    )


def extract_query_fragments(parsed: DataFrame, key: str) -> DataFrame:
    """Extract the quoted sentences and word shingles used to search for a quotation's source.

    Each row has the message's ``key``, ``level``, a ``piece`` hash, ``chars`` and ``is_run`` (true for shingles).
    Shingles overlap, so a sentence's character count is divided evenly among them.
    """
    passages = parsed.select(key, F.inline("passages")).filter("level > 0")
    sentences = passages.selectExpr(
        key, "level", "passage as piece", "double(chars) as chars", "false as is_run"
    )
    shingle_count = F.greatest(F.col("n_words") - SHINGLE_WORDS + 1, F.lit(1))
    shingles = _explode_shingles(passages, key).filter(F.col("place") < shingle_count)
    return sentences.union(
        shingles.select(
            key,
            "level",
            _shingle_hash(SHINGLE_WORDS),
            F.col("chars") / shingle_count,
            F.lit(True),
        )
    )


def extract_index_fragments(parsed: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``level`` and ``piece`` for every fragment that a quotation of the message could contain."""
    passages = parsed.select(key, F.inline("passages"))
    hashes = F.array(*map(_shingle_hash, range(1, SHINGLE_WORDS + 1)))
    shingles = _explode_shingles(passages, key).select(
        key, "level", F.explode(hashes).alias("piece")
    )
    return shingles.union(passages.select(key, "level", "passage"))


def _explode_shingles(passages: DataFrame, key: str) -> DataFrame:
    """Return a row per word position (``place``), with the null-padded word hashes of the shingle there (``run``)."""
    word_hashes = F.transform(
        F.split("words", " "),
        lambda word: F.xxhash64(F.btrim(word, F.lit(_PUNCTUATION))),
    )
    hashed = with_pushdown_barrier(passages, "words", word_hashes).withColumn(
        "n_words", F.size("words")
    )
    shifted = (
        F.slice("words", offset + 1, F.col("n_words")).alias(f"word_{offset}")
        for offset in range(SHINGLE_WORDS)
    )
    return hashed.select(
        key,
        "level",
        "chars",
        "n_words",
        F.posexplode(F.arrays_zip(*shifted)).alias("place", "run"),
    )


def _shingle_hash(length: int) -> Column:
    return F.xxhash64(*(f"run.word_{offset}" for offset in range(length)))


def _with_lines(messages: DataFrame) -> DataFrame:
    """Replace ``text`` with ``lines``, each with a quote ``level`` and ``content``. Attribution lines are dropped."""

    def strip_markers(line: Column) -> Column:
        return F.struct(line.alias("whole"), F.ltrim(line, F.lit("> \t")).alias("rest"))

    def parse_line(line: Column) -> Column:
        raw, stripped = line["whole"], line["rest"]
        markers = F.left(raw, F.octet_length(raw) - F.octet_length(stripped))
        level = F.octet_length(F.replace(F.replace(markers, F.lit(" ")), F.lit("\t")))
        content = F.when(markers.contains(">"), stripped).otherwise(raw)
        return F.struct(
            level.alias("level"),
            content.alias("content"),
            (stripped == "").alias("blank"),
        )

    def is_not_attribution(line: Column, index: Column) -> Column:
        next_line = F.get("lines", index + 1)
        line_after_next = F.get("lines", index + 2)
        next_level = F.greatest(
            next_line["level"],
            F.when(next_line["blank"], line_after_next["level"]),
            F.lit(0),
        )
        return ~(
            (next_level > line["level"]) & line["content"].rlike(ATTRIBUTION_PATTERN)
        )

    text = F.replace(F.coalesce("text", F.lit("")), F.lit("\r\n"), F.lit("\n"))
    lines = F.transform(F.transform(F.split(text, "\n"), strip_markers), parse_line)
    parsed = with_pushdown_barrier(messages, "lines", lines).drop("text")
    return with_pushdown_barrier(parsed, "lines", F.filter("lines", is_not_attribution))


def _unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, collapsing consecutive blank lines and trimming leading and trailing ones."""
    text = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["content"], "\n"
    )
    return F.btrim(F.regexp_replace(text, r"\n\s*\n", "\n\n"), F.lit("\n"))


def _split_paragraphs(lines: Column) -> Column:
    """Return the ``level`` and normalized ``words`` of each non-empty paragraph."""

    def mark_paragraph_start(line: Column, index: Column) -> Column:
        prev_line = F.get(lines, index - 1)
        is_continuation = (prev_line["level"] == line["level"]) & ~prev_line["blank"]
        paragraph_start = F.concat(
            F.lit("\n"), line["level"], F.lit(" "), line["content"]
        )
        return F.when(is_continuation, line["content"]).otherwise(paragraph_start)

    def parse_paragraph(paragraph: Column) -> Column:
        level = F.substring_index(paragraph, " ", 1)
        words = F.btrim(F.substr(paragraph, F.length(level) + 1), F.lit(" .!?"))
        return F.struct(level.try_cast("int").alias("level"), words.alias("words"))

    # Each paragraph becomes one line that starts with its level.
    unwrapped = F.regexp_replace(
        F.lower(F.array_join(F.transform(lines, mark_paragraph_start), " ")),
        _IRREGULAR_WHITESPACE,
        " ",
    )
    return F.filter(
        F.transform(F.split(unwrapped, "\n"), parse_paragraph),
        lambda paragraph: paragraph["words"] != "",
    )


def _split_passages(paragraph: Column) -> Column:
    def build_passage(sentence: Column) -> Column:
        passage_hash = F.xxhash64(F.rtrim(sentence, F.lit(" .!?"))).alias("passage")
        level = paragraph["level"].alias("level")
        chars = F.length(sentence).alias("chars")
        return F.struct(level, passage_hash, chars, sentence.alias("words"))

    return F.transform(
        F.array_remove(
            F.array_distinct(F.split(paragraph["words"], _SENTENCE_END)), ""
        ),
        build_passage,
    )
