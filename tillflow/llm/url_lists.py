"""Classify URL captures against the blocklist and allowlist entries in effect at fetch time.

A list is a changelog of timestamped entries: ``pattern``, ``action`` (``block``, ``allow`` or ``remove``),
``category``, ``listed_at`` and ``expires_at``. A pattern is a host, which also matches its subdomains, and an optional
path, which also matches its subpaths: ``example.com`` or ``example.com/forum``. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    call_function,
    col,
    concat,
    flatten,
    get,
    isnull,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    zeroifnull,
)

from tillflow.joins import join_lookup
from tillflow.llm.frames import join_results, checkpoint_and_cleanup
from tillflow.operators.ordering import with_last_non_null

# In ascending order of precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and userinfo, then the host (a name or bracketed IP address), an optional port, and the path.
_URL_REGEX = r"^\s*+(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's validity interval: ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``.

    An entry is valid from ``listed_at`` (inclusive) until its expiry or the pattern's next entry (exclusive).
    ``valid_to`` is null for open-ended intervals. Timestamp ties are broken by action (``block``, then ``allow``, then
    ``remove``), then latest expiry, then greatest category. Entries missing a host, timestamp or known action are
    ignored.
    """
    action = lower(trim("action"))
    precedence = array_position(array(*map(lit, ACTIONS)), action)
    entry = struct(
        precedence,
        isnull("expires_at"),
        "expires_at",
        "category",
        action.alias("action"),
    )
    deduped_df = (
        entries.filter(
            (precedence > 0)
            & (_extract_host("pattern") != "")
            & col("listed_at").isNotNull()
        )
        .select(
            concat(_extract_host("pattern"), _extract_path("pattern")).alias("pattern"),
            "listed_at",
            entry.alias("entry"),
        )
        .groupBy("pattern", "listed_at")
        .agg(F.max("entry").alias("entry"))
    )
    epoch = lit("1970-01-01").cast(entries.schema["listed_at"].dataType)
    with_next_entry_df = with_last_non_null(
        deduped_df.withColumn("age", epoch - col("listed_at")),
        ["pattern"],
        ["age"],
        "listed_at",
    )
    intervals_df = with_next_entry_df.selectExpr(
        "pattern",
        "entry.action",
        "entry.category",
        "listed_at AS valid_from",
        "least(latest, entry.expires_at) AS valid_to",
    )
    return intervals_df.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each capture (url, fetched_at) to the most specific entry valid at fetch time, and add a ``blocked`` flag.

    The entry's columns are ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``. The longest host
    match takes precedence, then the longest path. Host matching is case-insensitive, and the scheme, userinfo, port,
    query and fragment are ignored. Captures with no matching entry, or a null URL or timestamp, get null entry columns
    and are not blocked.

    The as-of join sorts captures and intervals into a single timeline partitioned by range. It therefore tolerates
    host skew in either input, and never joins a capture to a pattern's full history.
    """
    intervals_df = checkpoint_and_cleanup(validity_intervals(entries))
    num_labels, num_segments = _specificity("pattern")
    max_labels, max_segments = intervals_df.agg(
        zeroifnull(F.max(num_labels)), zeroifnull(F.max(num_segments))
    ).first()
    # Patterns more specific than every entry can't affect the result.
    candidate_patterns = _candidate_patterns(max_labels, max_segments)
    join_keys = {"place": get(candidate_patterns, 0), "fetched_at": col("fetched_at")}

    probes_df = captures.select(
        candidate_patterns.alias("patterns"), "fetched_at"
    ).dropna()
    probes_df = probes_df.selectExpr(
        "get(patterns, 0) AS place", "fetched_at", "explode(patterns) AS pattern"
    )
    matched_df = join_lookup(
        probes_df, intervals_df.select("pattern").distinct(), "pattern", "left_semi"
    ).distinct()
    timeline_df = matched_df.selectExpr(
        "*", "fetched_at AS at", "true AS is_capture"
    ).unionByName(
        intervals_df.selectExpr(
            "pattern", "valid_from AS at", "false AS is_capture", "struct(*) AS entry"
        ),
        allowMissingColumns=True,
    )
    active_df = with_last_non_null(
        checkpoint_and_cleanup(timeline_df),
        ["pattern"],
        ["at", "is_capture", "place"],
        "entry",
    ).filter(
        "is_capture AND latest IS NOT NULL AND (latest.valid_to IS NULL OR at < latest.valid_to)"
    )
    best_matches_df = active_df.groupBy(*join_keys).agg(
        max_by("latest", struct(num_labels, num_segments)).alias("entry")
    )
    classified_df = join_results(
        captures, best_matches_df.select(*join_keys, "entry.*"), join_keys
    )
    return classified_df.withColumn("blocked", col("action").eqNullSafe("block"))


def _extract_host(url_col: str) -> Column:
    return btrim(lower(regexp_extract(url_col, _URL_REGEX, 1)), lit("*."))


def _extract_path(url_col: str) -> Column:
    return rtrim(regexp_extract(url_col, _URL_REGEX, 2), lit("/"))


def _specificity(pattern_col: str) -> tuple[Column, Column]:
    """Return the number of host labels and the number of path segments."""
    return (
        size(split(substring_index(pattern_col, "/", 1), r"\.")),
        size(split(pattern_col, "/")) - 1,
    )


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Return the patterns matching ``url`` within the given label and segment limits, most specific first."""

    def build_patterns(parts: Column) -> Column:
        label_counts = sequence(
            least(size(split(parts.host, r"\.")), lit(max(max_labels, 1))), lit(1)
        )
        segment_counts = sequence(
            least(size(split(parts.path, "/")), lit(max_segments + 1)), lit(1)
        )
        paths = transform(
            segment_counts,
            lambda count: call_function("substring_index", parts.path, lit("/"), count),
        )
        hosts = transform(
            label_counts,
            lambda count: call_function(
                "substring_index", parts.host, lit("."), -count
            ),
        )
        return flatten(
            transform(
                hosts, lambda host: transform(paths, lambda path: concat(host, path))
            )
        )

    # Parse the URL once rather than once per pattern.
    return transform(
        array(
            struct(
                _extract_host("url").alias("host"), _extract_path("url").alias("path")
            )
        ),
        build_patterns,
    )[0]
