"""Finding issue-tracker IDs in branch names, task files and prompts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.text import SPACE, first_word

# A key such as PROJ-123. Look-arounds stand in for \b, which in Java also counts non-ASCII letters.
TASK_ID_PATTERN = r"(?<![A-Za-z0-9_])[A-Z][A-Z0-9]{1,9}-[0-9]+(?![A-Za-z0-9_])"
# What a person types to name the task outright: "#task PROJ-1", "task: PROJ-1" or "tarefa: PROJ-1".
MARKER_PATTERN = r"(?i)(?:#\s*task|task\s*:|tarefa\s*:)\s*([a-z][a-z0-9]{1,9}-[0-9]+)"


def extract_task_ids(text: Column, pattern: str = TASK_ID_PATTERN) -> Column:
    """The distinct IDs in the text. A match's ID is its first group, or else all of it.

    Raises ``ValueError`` unless ``pattern`` is a Java regular expression.
    """
    if pattern == TASK_ID_PATTERN:
        return F.array_distinct(
            F.regexp_extract_all(_blank_unless_hyphenated(text), F.lit(pattern), 0)
        )
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    if _count_capture_groups(pattern):
        groups = F.regexp_extract_all(text, F.lit(pattern), 1)
        matches = F.zip_with(
            groups,
            matches,
            lambda group, whole: F.when(group != "", group).otherwise(whole),
        )
    return F.array_distinct(matches)


def single_id_or_null(ids: Column) -> Column:
    """The ID of a list of exactly one. Several are ambiguous, and no link beats a wrong one."""
    return F.when(F.get(ids, 1).isNull() & F.get(ids, 0).isNotNull(), F.get(ids, 0))


def sole_task_id(text: Column, pattern: str = TASK_ID_PATTERN) -> Column:
    """The text's ID if it holds exactly one distinct ID; else null."""
    return single_id_or_null(extract_task_ids(text, pattern))


def marked_task_id(text: Column) -> Column:
    """The upper-cased ID behind the text's first marker; else null."""
    marked = F.regexp_extract_all(
        _blank_unless_hyphenated(text), F.lit(MARKER_PATTERN.replace(r"\s", SPACE)), 1
    )
    return F.translate(F.get(marked, 0), ascii_lowercase, ascii_uppercase)


def file_task_id(text: Column, pattern: str = TASK_ID_PATTERN) -> Column:
    """The task that a repository's task file names: its sole ID, or else its first word."""
    return F.coalesce(sole_task_id(text, pattern), first_word(text))


def _blank_unless_hyphenated(text: Column) -> Column:
    """Empties text without a hyphen, which holds no key. That test is far cheaper than the search."""
    return F.when(~text.contains("-"), "").otherwise(text)


def _count_capture_groups(pattern: str) -> int:
    """Compiles the pattern with the engine that will run it, since Python's dialect differs."""
    try:
        compiled = SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        raise ValueError(
            f"task pattern {pattern!r} is not a valid regular expression"
        ) from error
    return compiled.matcher("").groupCount()
