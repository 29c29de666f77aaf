"""Column expressions for strings and paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: tab through carriage return, the byte-order mark and Unicode separators.
_SPACE_CHARACTERS = r"\t-\r\uFEFF\p{Z}"
SPACE = f"[{_SPACE_CHARACTERS}]"
_NOT_SPACE = f"[^{_SPACE_CHARACTERS}]"


def is_blank(text: Column) -> Column:
    return ~text.rlike(_NOT_SPACE)


def first_word(text: Column) -> Column:
    """Return the first whitespace-delimited word, or null for blank text."""
    return F.regexp_substr(text, F.lit(f"{_NOT_SPACE}+"))


def after_last_slash(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the basename, ignoring trailing slashes: empty for ``/``, null for a null or empty path."""
    return F.when(path != "", after_last_slash(F.rtrim(path, F.lit("/"))))
