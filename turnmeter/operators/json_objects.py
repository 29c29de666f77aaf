"""Strict JSON parsing with a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.events import Schema, to_struct_ddl
from turnmeter.operators.reuse import with_pushdown_barrier

# Accept standard JSON only, but lift the parser's limits on depth and length.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_END_SENTINEL = "end_mark"
# Also match unterminated strings, which would otherwise be rescanned from each escaped quote.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# A JSON value's first character identifies its type; any other starts a number. Strings are prefixed with "s".
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: Schema
) -> DataFrame:
    """Parse ``text`` into struct column ``name``, which is null unless the text is exactly one JSON object.

    Members whose type does not match ``schema`` are null, and undeclared members are skipped.
    """
    return _with_single_json_value(
        df, name, text, to_struct_ddl({**schema, _END_SENTINEL: "string"})
    )


def with_member_types(df: DataFrame, text: Column) -> DataFrame:
    """Explode ``text`` into one row per top-level ``member`` with its ``json_type``, keeping the last duplicate."""
    # Parsed as strings, "7" and 7 are indistinguishable, so prefix all JSON strings, including member names.
    parsed = _with_single_json_value(
        df,
        "_members",
        F.regexp_replace(text, _STRING_PATTERN, '"s$1'),
        "map<string,string>",
    )
    sorted_entries = F.expr("""
        sort_array(transform(
            map_entries(_members),
            (entry, place) -> named_struct('key', entry.key, 'place', place, 'first', left(entry.value, 1))
        ))
    """)
    unique_entries = F.expr(
        "filter(_members, (entry, place) -> entry.key is distinct from get(_members, place + 1).key)"
    )
    members = with_pushdown_barrier(parsed, "_members", sorted_entries).withColumn(
        "_members", F.explode(unique_entries)
    )
    first_char = F.col("_members.first")
    json_type = F.when(first_char.isNull(), "null")
    for character, type_name in _JSON_TYPES.items():
        json_type = json_type.when(first_char == character, type_name)
    output_columns = {
        "member": F.substr("_members.key", F.lit(2)),
        "json_type": json_type.otherwise("number"),
    }
    return members.withColumns(output_columns).drop("_members")


def with_meta(
    events: DataFrame, schema: Schema, only: Column | None = None
) -> DataFrame:
    """Extract top-level members of ``meta`` into columns; the ``only`` predicate limits which rows are parsed.

    Parsing is skipped for text that contains neither a member name nor a Unicode escape that could encode one.
    Event summaries already have these columns instead of ``meta`` and are returned unchanged.
    """
    if "meta" not in events.columns:
        return events
    may_contain_member = F.expr(
        " or ".join(f"contains(meta, r'{substring}')" for substring in (*schema, r"\u"))
    )
    text = F.when(
        may_contain_member if only is None else only & may_contain_member, F.col("meta")
    )
    parsed = with_json_object(events, "_meta", text, schema)
    return parsed.select("*", *(f"_meta.{member}" for member in schema)).drop("_meta")


def has_array_member(text: Column, member: str) -> Column:
    """Return whether a member with this name, at any depth, is an array."""
    return text.rlike(rf'"{member}"\s*:\s*\[')


def _with_single_json_value(
    df: DataFrame, name: str, text: Column, value_type: str
) -> DataFrame:
    """Parse ``text`` into column ``name``, which is null unless the text is exactly one valid JSON value.

    ``from_json`` alone ignores trailing content and returns an empty value for malformed input. To detect both, the
    text is parsed as the middle element of an array, between two sentinels that hold its hash. Text that closes the
    array early or adds elements cannot produce exactly those three elements.
    """
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit(f'{{"{_END_SENTINEL}":"'), text_hash, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"}
    parsed = with_pushdown_barrier(
        df,
        name,
        F.from_json(envelope, f"values array<{value_type}>, flawed string", options),
    )
    first, value, last = (F.get(f"{name}.values", index) for index in range(3))
    is_enclosed = (
        (F.size(f"{name}.values") == 3)
        & (first[_END_SENTINEL] == text_hash)
        & (last[_END_SENTINEL] == first[_END_SENTINEL])
    )
    # The parser recovers from type mismatches, and as a result sometimes from syntax errors too. For records
    # flagged as corrupt, a second parse that skips all members distinguishes the two cases.
    is_valid = (
        F.col(f"{name}.flawed").isNull()
        | F.from_json(envelope, "flawed string", options)["flawed"].isNull()
    )
    return with_pushdown_barrier(parsed, name, F.when(is_enclosed & is_valid, value))
