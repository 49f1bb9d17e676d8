"""Filter captures against point-in-time blocklists and allowlists, using only SQL functions.

Lists change over time: a site may be blocked, unblocked and blocked again. The change log is
converted to validity intervals, and an as-of join matches each capture to the entries that were
active when it was fetched.

An entry's target is a host (including subdomains) and an optional path (including subpaths).
Matching ignores the scheme, user info, port, query, fragment, empty path segments and host case.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column, unique_column_name
from tallyframe.llm.support.arrays import let, index_range
from tallyframe.llm.support.groups import get_shuffle_partitions
from tallyframe.operators.joins import ROWS_PER_TASK, lookup_join, skewed_join
from tallyframe.storage.scratch import materialize

# Group 1 is the host and group 2 the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*+\]|[^:/?#\s]*+)[^/?#]*+([^?#\s]*+)"
)
_RULE_KEY_COLUMNS = ["target", "list_name", "verdict"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log of list entries into validity intervals.

    A change has `list_name`, `verdict` (`block` or `allow`), `pattern` (a host or a URL), `action`
    (`add` or `remove`) and `changed_at`. The result has `target`, `list_name`, `verdict`,
    `valid_from` (inclusive) and `valid_to` (exclusive; null while the entry is still active).

    Adding a listed entry or removing an unlisted one is a no-op, and removals take precedence on
    timestamp ties. Changes with a null field, a pattern without a host, or an unknown verdict
    or action are ignored.

    Long histories are partitioned by week. Only the first and last state of each week are shuffled
    to a single task, where they are merged with those of adjacent weeks.
    """
    target = _format_target(
        _host_labels(col("pattern")), _path_segments(col("pattern"))
    )
    valid_changes = (
        changes.select(
            target.alias("target"), "list_name", "verdict", "action", "changed_at"
        )
        .dropna()
        .filter("verdict IN ('block', 'allow') AND action IN ('add', 'remove')")
    )
    week = floor(unix_date(col("changed_at").cast("date")) / 7).alias("week")
    week_window = Window.partitionBy(*_RULE_KEY_COLUMNS, "week").orderBy("valid_from")
    states = (
        valid_changes.groupBy(
            *_RULE_KEY_COLUMNS, week, col("changed_at").alias("valid_from")
        )
        .agg(bool_and(col("action") == "add").alias("listed"))
        .withColumn("was_listed", lag("listed").over(week_window))
        .filter("listed IS DISTINCT FROM was_listed")
        .withColumn("valid_to", lead("valid_from").over(week_window))
    )
    is_interior = expr("was_listed IS NOT NULL AND valid_to IS NOT NULL")
    interior_intervals = states.filter(is_interior & col("listed")).select(
        *_RULE_KEY_COLUMNS, "valid_from", "valid_to"
    )
    return interior_intervals.union(
        _merge_weekly_intervals(states.filter(~is_interior))
    )


def judge_captures(
    captures: DataFrame,
    intervals: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
    *,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `blocked`, the count of matching entries `n_active`, and the highest-precedence `entry`.

    `intervals` is the output of `build_validity_intervals`. Precedence is by longest host, then
    longest path, then block over allow, then list name. A capture with no timestamp, URL or host
    matches no entry and is not blocked. Duplicate rows are preserved.

    URLs may be of any length, and empty input produces an empty DataFrame. Other columns pass
    through unless their names collide with an output column.
    """
    key_column, decision_column = (
        unique_column_name(prefix, captures.columns) for prefix in ("capture", "ruling")
    )
    join_key = struct(
        column(url_column).alias("url"), column(time_column).alias("time")
    )
    keyed_captures = captures.withColumn(key_column, join_key)
    visits = materialize(
        keyed_captures.select(f"{key_column}.*").dropna().distinct(), "visits"
    )
    active_entries = _join_active_entries(
        visits, materialize(intervals, "url-lists"), rows_per_task
    )

    precedence = struct(
        -length(substring_index("target", "/", 1)),
        -length("target"),
        col("verdict") != "block",
        "list_name",
    )
    decision = struct(
        count("*").alias("n_active"),
        min_by(struct(*_RULE_KEY_COLUMNS, "valid_from", "valid_to"), precedence).alias(
            "entry"
        ),
    )
    decisions = active_entries.groupBy(struct("url", "time").alias(key_column)).agg(
        decision.alias(decision_column)
    )
    joined = skewed_join(
        keyed_captures,
        decisions,
        key_column,
        right_is_unique=True,
        rows_per_task=rows_per_task,
    )
    return joined.withColumns(
        {
            "blocked": col(decision_column).entry.verdict.eqNullSafe("block"),
            "n_active": coalesce(col(decision_column).n_active, lit(0)),
            "entry": col(decision_column).entry,
        }
    ).drop(key_column, decision_column)


def drop_blocked(
    captures: DataFrame,
    intervals: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return the captures that were not blocked at fetch time, with their original columns."""
    wrapped = captures.select(struct("*"), column(url_column), column(time_column))
    flagged_captures = judge_captures(
        wrapped.toDF("row", "url", "fetched_at"), intervals
    )
    return flagged_captures.filter(~col("blocked")).select("row.*")


def _merge_weekly_intervals(states: DataFrame) -> DataFrame:
    """Extend each week's last state to the start of the next state and merge adjacent intervals."""
    rule_window = Window.partitionBy(*_RULE_KEY_COLUMNS).orderBy("valid_from")
    is_new_interval = ~lag("valid_to").over(rule_window).eqNullSafe(col("valid_from"))
    return (
        states.withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(rule_window))
        )
        .filter("listed")
        .withColumn("opened", when(is_new_interval, col("valid_from")))
        .withColumn("opened", F.max("opened").over(rule_window))
        .groupBy(*_RULE_KEY_COLUMNS, "opened")
        .agg(max_by("valid_to", "valid_from"))
    )


def _host_labels(url: Column) -> Column:
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    return regexp_extract_all(host, lit(r"[^.*]+"), 0)


def _path_segments(url: Column) -> Column:
    return regexp_extract_all(regexp_extract(url, _URL_PATTERN, 2), lit("[^/]+"), 0)


def _format_target(labels: Column, segments: Column) -> Column:
    return when(size(labels) > 0, concat_ws("/", array_join(labels, "."), segments))


def _covering_targets(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return all combinations of the URL's host suffixes and path prefixes, up to the given depths."""

    def build_targets(labels: Column, segments: Column) -> Column:
        host_suffixes = transform(
            index_range(least(size(labels), lit(max_labels))),
            lambda n: F.slice(labels, -n - 1, n + 1),
        )
        depths = sequence(lit(0), least(size(segments), lit(max_segments)))

        def build_host_targets(host: Column) -> Column:
            return transform(
                depths, lambda depth: _format_target(host, F.slice(segments, 1, depth))
            )

        return flatten(transform(host_suffixes, build_host_targets))

    return let(
        _host_labels(url),
        lambda labels: let(
            _path_segments(url), lambda segments: build_targets(labels, segments)
        ),
    )


def _join_active_entries(
    visits: DataFrame, intervals: DataFrame, rows_per_task: int
) -> DataFrame:
    """As-of join each `(url, time)` to every interval that matches the URL and contains the time.

    Each rule's intervals and visits are unioned and sorted by time, and the latest interval is
    forward-filled. This is linear, whereas a regular join would pair every visit with every interval.
    Skewed targets are salted across several tasks, with their intervals replicated for each salt.
    """
    max_labels, max_segments = intervals.agg(
        F.max(size(_host_labels(col("target")))),
        F.max(size(_path_segments(col("target")))),
    ).first()
    targets = _covering_targets(col("url"), max_labels or 0, max_segments or 0)
    visit_targets = visits.withColumn("target", explode(targets))

    rows_per_salt = min(
        rows_per_task, visits.count() // get_shuffle_partitions(visits) + 1
    )
    salt_counts = visit_targets.groupBy("target").agg(
        ceil(count("*") / rows_per_salt).alias("parts")
    )
    rules = materialize(
        intervals.select(*_RULE_KEY_COLUMNS).distinct().join(salt_counts, "target"),
        "url-rules",
    )
    salted_visits = lookup_join(visit_targets, rules, ["target"], "inner").select(
        *_RULE_KEY_COLUMNS,
        pmod(xxhash64("url", "time"), "parts").alias("part"),
        "time",
        "url",
    )
    replicated_intervals = intervals.join(rules, _RULE_KEY_COLUMNS).select(
        *_RULE_KEY_COLUMNS,
        explode(index_range(col("parts"))).alias("part"),
        struct("valid_from", "valid_to").alias("validity"),
    )
    as_of_window = (
        Window.partitionBy(*_RULE_KEY_COLUMNS, "part")
        .orderBy(coalesce("time", "validity.valid_from"), col("url").isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_visits.unionByName(replicated_intervals, allowMissingColumns=True)
        .withColumn("validity", last("validity", ignorenulls=True).over(as_of_window))
        .select("url", "time", *_RULE_KEY_COLUMNS, "validity.*")
        .filter("time >= valid_from AND (valid_to IS NULL OR time < valid_to)")
    )
