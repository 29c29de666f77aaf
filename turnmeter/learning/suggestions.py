"""Suggest the most likely task for each unlinked session.

Users tend to work on a task for days, so candidates come from the nearest linked sessions of the
same user or project, the user's main tasks that week, and branch matches that are too loose for
the linking rules. A logistic regression trained on the linked sessions learns the weight of each
evidence type.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    in_known_session,
    is_activity,
    is_event_type,
    sum_or_zero,
)
from turnmeter.functions.task_ids import sole_task_id, extract_task_ids
from turnmeter.functions.times import DAY, HOUR, elapsed, time_bucket
from turnmeter.learning.saved import load_model, save_model
from turnmeter.operators.dedupe import last_per_key
from turnmeter.operators.json_objects import with_meta
from turnmeter.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_time_ordered_scans,
)
from turnmeter.operators.reuse import materialize

# A neighbouring session this many hours away has a weight of 0.5.
HALF_LIFE_HOURS = 48
# Minimum share of a week's linked sessions for a task to count as a main task.
MAIN_TASK_SHARE = 0.2

_EVIDENCE_TYPES = ("person_and_project", "person", "project", "week", "branch")
_CANDIDATE_COLUMNS = ("session_id", "task_id", "suggested_task_id")
_SESSION_COLUMNS = ("session_id", "user_name", "project", "started")


def suggest_tasks(
    events: DataFrame, task_states: DataFrame, model_path: str
) -> DataFrame:
    """Return the most likely task and its predicted probability for each unlinked session.

    Both are null if the session has no candidates or there are no training examples. The fitted
    model is saved to ``model_path``.
    """
    spark = events.sparkSession
    sessions = materialize(_session_profiles(events, task_states))
    candidates = materialize(_generate_candidates(sessions)).withColumn(
        "features", array_to_vector("features")
    )
    label = (F.col("suggested_task_id") == F.col("task_id")).cast("double")
    training_df = candidates.filter(F.col("task_id").isNotNull()).withColumn(
        "label", label
    )
    unlinked = sessions.filter(F.col("task_id").isNull())
    if training_df.isEmpty():
        return unlinked.selectExpr(
            *_SESSION_COLUMNS,
            "string(null) as suggested_task_id",
            "double(null) as confidence"
        )
    save_model(
        spark, LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df), model_path
    )

    model = load_model(spark, LogisticRegressionModel, model_path)
    predictions = model.transform(candidates.filter(F.col("task_id").isNull()))
    scores = predictions.select(
        "session_id",
        "suggested_task_id",
        vector_to_array("probability")[1].alias("confidence"),
    )
    top_candidates = last_per_key(
        scores, ["session_id"], ["confidence", "suggested_task_id"]
    )
    return unlinked.select(*_SESSION_COLUMNS).join(top_candidates, "session_id", "left")


def _session_profiles(events: DataFrame, task_states: DataFrame) -> DataFrame:
    """Return the start time and the latest user, project, branch and task of each known session."""

    def latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct("ts", "event_id"))
        ).alias(name)

    activity = events.filter(is_activity() & in_known_session())
    with_branch = with_meta(
        activity, {"gitBranch": "string"}, only=is_event_type("message")
    )
    sessions = with_branch.groupBy("session_id").agg(
        F.min("ts").alias("started"),
        *map(latest_non_null, ("user_name", "project", "gitBranch", "task_id"))
    )
    links = task_states.select("session_id", F.col("task_id").alias("linked_task"))
    return sessions.join(links, "session_id", "left").withColumn(
        "task_id", F.coalesce("linked_task", "task_id")
    )


def _generate_candidates(sessions: DataFrame) -> DataFrame:
    """Return each session's candidate tasks, with the count and total weight per evidence type as features."""
    evidence = (
        _neighbour_candidates(sessions)
        .unionByName(_weekly_candidates(sessions))
        .unionByName(_branch_candidates(sessions))
    )
    weights_by_type = [
        F.when(F.col("kind") == kind, F.col("weight")) for kind in _EVIDENCE_TYPES
    ]
    features = F.array(
        *map(F.count, weights_by_type), *map(sum_or_zero, weights_by_type)
    )
    return evidence.groupBy(*_CANDIDATE_COLUMNS).agg(features.alias("features"))


def _neighbour_candidates(sessions: DataFrame) -> DataFrame:
    """Return the tasks of the nearest linked sessions, excluding the session itself to avoid label leakage."""
    user = _normalize_user_name()
    project = F.nullif("project", F.lit(""))
    contexts = {
        "person_and_project": F.concat(user, F.lit("\n"), project),
        "person": user,
        "project": project,
    }
    session_contexts = sessions.withColumns(contexts).unpivot(
        ["session_id", "started", "task_id"], list(contexts), "kind", "context"
    )
    link = F.when(F.col("task_id").isNotNull(), F.struct("task_id", "started"))
    with_neighbours = with_time_ordered_scans(
        session_contexts,
        ["context", "kind"],
        ["started", "session_id"],
        before=previous_non_null(link),
        after=next_non_null(link),
    )
    hours_apart = F.abs(elapsed(F.col("started"), F.col("neighbour.started"), HOUR))
    return with_neighbours.withColumn(
        "neighbour", F.explode(F.array_compact(F.array("before", "after")))
    ).select(
        "session_id",
        "task_id",
        F.col("neighbour.task_id").alias("suggested_task_id"),
        "kind",
        (HALF_LIFE_HOURS / (HALF_LIFE_HOURS + hours_apart)).alias("weight"),
    )


def _weekly_candidates(sessions: DataFrame) -> DataFrame:
    """Return the main tasks per user and project in two overlapping weeks, excluding the session's own link."""
    half_week = time_bucket(F.col("started"), DAY * 3.5)
    week_keys = ["person", "project", "week"]
    # Wrap the project in a struct to make the join null-safe.
    project = F.struct("project").alias("project")
    weeks = F.explode(F.array(half_week, half_week + 1))
    session_weeks = sessions.select(
        "session_id", "task_id", _normalize_user_name(), project, weeks.alias("week")
    )
    task_counts = (
        session_weeks.dropna(subset="task_id")
        .groupBy(*week_keys, F.col("task_id").alias("suggested_task_id"))
        .count()
    )
    totals = task_counts.groupBy(*week_keys).agg(F.sum("count").alias("linked"))
    candidates = task_counts.join(totals, week_keys).filter(
        F.col("count") >= (F.col("linked") - 1) * MAIN_TASK_SHARE
    )

    other_task_count = F.expr("count - int(task_id <=> suggested_task_id)")
    other_total = F.expr("linked - int(task_id is not null)")
    return (
        session_weeks.join(candidates, week_keys)
        .filter(
            (other_task_count > 0) & (other_task_count >= other_total * MAIN_TASK_SHARE)
        )
        .select(
            *_CANDIDATE_COLUMNS,
            F.lit("week").alias("kind"),
            (other_task_count / (other_total + 1)).alias("weight")
        )
    )


def _normalize_user_name() -> Column:
    return F.lower(F.trim("user_name")).alias("person")


def _branch_candidates(sessions: DataFrame) -> DataFrame:
    """Return known tasks whose ID appears in the branch name in lower case or alongside another ID.

    Branches with exactly one ID are skipped: they already linked their session and would leak the label.
    """
    branch = F.col("gitBranch")
    branch_tasks = sessions.filter(sole_task_id(branch).isNull()).select(
        "session_id",
        "task_id",
        F.explode(extract_task_ids(F.upper(branch))).alias("suggested_task_id"),
    )
    known_tasks = sessions.select(
        F.col("task_id").alias("suggested_task_id")
    ).distinct()
    return branch_tasks.join(known_tasks, "suggested_task_id", "left_semi").selectExpr(
        "*", "'branch' as kind", "1.0d as weight"
    )
