"""Allow or block URLs by host and path rules, using a sort-merge range join built from native functions.

With its labels reversed, a host and all its subdomains share a prefix, and all keys with a prefix form one
interval of the sort order. URLs and interval boundaries are sorted together, and a sweep line tracks the stack
of open intervals. The first sweep finds the rule hosts matching each URL; the second finds their path rules.

Nothing is broadcast, so the rule table can be as large as the URL table, and a skewed host is spread across
many range partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    last,
    length,
    lit,
    octet_length,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from marginbook.functions.frames import union_by_name
from marginbook.functions.sequences import (
    POSITION_COLUMN,
    RANGE_ID_COLUMN,
    repartition_by_range_id,
    range_partition_and_sort,
)
from marginbook.llm.columns import lower_ascii

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Change in stack depth for each event type.
PUSH, LOOK, POP = 1, 0, -1
MAX_KEY_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, host, path``, the applied ``rule`` (or null) and the ``verdict`` per ``page_id, url`` row.

    A ``host, path, verdict`` rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The rule with the longest combined host and path takes precedence; ties go to ``block``, then to the longer
    host. Hosts are compared after ASCII lowercasing, with no other normalization and with ports included.

    A URL that is null or lacks ``://`` has an empty host and path and, like any unmatched URL, gets the
    ``default``. A rule without a path matches every path; one without a host or a verdict is ignored. Rules are
    deduplicated. Every page row is returned, including null and duplicate ids; empty input gives empty output.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    urls = pages.select(
        struct("page_id", host.alias("host"), path.alias("path")).alias("point")
    )
    ranked_rules = _rank_rules(rules)

    rule_hosts = ranked_rules.select(
        col("host_key").alias("key"), col("host_key").alias("entry")
    ).distinct()
    host_matches = match_key_prefixes(
        urls.withColumn("key", _host_key(col("point.host"))), rule_hosts
    )
    path_lookups = host_matches.select(
        "point", POSITION_COLUMN, explode("stack").alias("host_key")
    ).select(
        _path_key("host_key", "point.path"),
        col("point").withField("row", col(POSITION_COLUMN)).alias("point"),
    )
    path_matches = match_key_prefixes(
        path_lookups, ranked_rules.select(_path_key("host_key", "path"), "entry")
    )

    best_matches = path_matches.groupBy("point").agg(
        F.max(try_element_at("stack", lit(-1))).alias("winner")
    )
    verdicts = union_by_name(
        [
            best_matches.select(
                "point.page_id",
                "point.host",
                "point.path",
                "winner.rule",
                "winner.verdict",
            ),
            host_matches.filter(size("stack") == 0).select("point.*"),
        ]
    )
    return verdicts.withColumn("verdict", coalesce("verdict", lit(default)))


def match_key_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each ``key, point`` row, collect the entries of all matching prefixes into ``stack``, shortest first.

    ``prefixes`` has one ``key, entry`` row per key. The result has ``point``, ``stack`` and a unique
    ``POSITION_COLUMN``. Each stack slot holds the last entry pushed at that depth, so a window function can
    compute it.
    """
    key = col("key").cast("binary")
    boundaries = prefixes.withColumn("prefix", col("key"))
    events = union_by_name(
        [
            boundaries.withColumns({"key": key, "step": lit(PUSH)}),
            points.withColumns({"key": key, "step": lit(LOOK)}),
            boundaries.withColumns(
                {"key": concat(key, lit(MAX_KEY_SENTINEL)), "step": lit(POP)}
            ),
        ]
    )
    partitioned = _with_carried_over_intervals(
        range_partition_and_sort(events, ["key", desc("step"), xxhash64("point")])
    )
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        partitioned.filter(col("step") != LOOK)
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )

    push_depth = when(col("step") == PUSH, col("depth"))
    slots = [
        last(when(push_depth == level, col("entry")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    ]
    with_slots = (
        repartition_by_range_id(partitioned)
        .withColumn("depth", depth)
        .withColumn("slots", array(*slots))
    )
    return with_slots.filter(col("step") == LOOK).select(
        "point", POSITION_COLUMN, F.slice("slots", 1, "depth").alias("stack")
    )


def _with_carried_over_intervals(events: DataFrame) -> DataFrame:
    """Prepend push events to each range partition for intervals still open from earlier ones, outermost first."""
    intervals = events.filter(col("step") != LOOK).groupBy("prefix", "entry")
    spanning = intervals.agg(
        F.min(RANGE_ID_COLUMN).alias("first"), F.max(RANGE_ID_COLUMN).alias("last")
    ).filter("first < last")
    carried_over = spanning.select(
        "entry",
        lit(PUSH).alias("step"),
        (octet_length("prefix") - lit(2**32)).alias(POSITION_COLUMN),
        explode(sequence(col("first") + 1, "last")).alias(RANGE_ID_COLUMN),
    )
    return union_by_name([events, carried_over])


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``entry`` per ``host_key`` and ``path``, using struct ordering as the priority."""
    host = lower_ascii(col("host").cast("string"))
    path = coalesce(col("path").cast("string"), lit(""))
    entry = struct(
        (length(host) + length(path)).alias("length"),
        (col("verdict") == BLOCK).alias("blocks"),
        length(host).alias("host_length"),
        concat(host, path).alias("rule"),
        col("verdict").cast("string").alias("verdict"),
    )
    valid_rules = rules.filter((host != "") & col("verdict").isNotNull())
    keyed_rules = valid_rules.select(
        _host_key(host).alias("host_key"), path.alias("path"), entry.alias("entry")
    )
    return keyed_rules.groupBy("host_key", "path").agg(F.max("entry").alias("entry"))


def _host_key(host: Column) -> Column:
    """``www.example.net`` becomes ``net.example.www.``; the last dot makes a prefix end with a label."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key_column: str, path_column: str) -> Column:
    return concat(host_key_column, lit("/"), path_column).alias("key")
