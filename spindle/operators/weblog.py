"""Access-log operators: parsing, de-duplication and the log reports.

Input is the delivered-lines table (``line_id, source_file, line_no, line,
received_at``).  A replay repeats a whole row, so a line is a distinct
``line_id``.  Operators parse fields first and de-duplicate on ``line_id``
after selecting only the columns a report needs; the de-duplication is an
aggregate with a map-side partial step, so a line delivered many times (even a
replay group holding a large share of all rows) collapses inside each task
before the shuffle.  Predicates that depend only on a line's own text (status
filters) are applied before de-duplication, since copies are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions import logs as L
from spindle.operators.ranking import smallest_distinct, top_k

PARSED_COLUMNS = ["line_id", "host", "time_text", "path", "status", "bytes"]
INGEST_COLUMNS = [
    "line_id",
    "source_file",
    "line_no",
    "host",
    "time_text",
    "path",
    "status",
    "bytes",
    "event_time",
    "event_date",
]


def with_log_fields(lines: DataFrame) -> DataFrame:
    """Add ``host, time_text, path, status, bytes`` and ``event_time, event_date``."""
    line = F.col("line")
    fields = L.log_fields(line)
    df = lines.withColumns(fields)
    return df.withColumns({"event_time": L.event_time(F.col("time_text"))}).withColumn(
        "event_date", L.utc_date(F.col("event_time"))
    )


def distinct_lines(
    lines: DataFrame, columns: Sequence[str] = PARSED_COLUMNS, where: Column | None = None
) -> DataFrame:
    """One row per ``line_id`` with the requested parsed or raw columns.

    Copies of a line are identical rows, so every column derived from the
    row is the same for all copies and a ``distinct`` over the projected
    columns keeps exactly one row per line id.  It plans as a hash aggregate
    on the keys (string columns included), partially applied in each task.
    ``where`` may only use columns that are functions of the line's own row;
    it is applied before de-duplication.
    """
    df = with_log_fields(lines)
    if where is not None:
        df = df.where(where)
    cols = list(dict.fromkeys(["line_id", *columns]))
    return df.select(*cols).distinct()


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parsed fields of every distinct line, sentinels included; nothing dropped."""
    return distinct_lines(lines, PARSED_COLUMNS)


def ingest_rows(lines: DataFrame) -> DataFrame:
    """Parsed request rows with event time: the ingest table's content."""
    return distinct_lines(lines, INGEST_COLUMNS)


def line_counts(lines: DataFrame) -> DataFrame:
    """``lines`` (distinct line ids) and ``delivered_rows`` (replays included)."""
    return lines.agg(
        F.count_distinct("line_id").alias("lines"), F.count(F.lit(1)).alias("delivered_rows")
    )


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct lines in file order, parsed, with a 1-based rank."""
    cols = ["line_id", "source_file", "line_no", "host", "time_text", "path", "status", "bytes"]
    order = [F.col("source_file").asc(), F.col("line_no").asc(), F.col("line_id").asc()]
    first = smallest_distinct(lines, ["source_file", "line_no", "line_id"], n)
    chosen = lines.join(F.broadcast(first.select("line_id")), "line_id", "left_semi")
    cut = top_k(distinct_lines(chosen, cols), n, *order)
    return cut.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def content_size_stats(parsed: DataFrame) -> DataFrame:
    """Min, max and mean of ``bytes``; sentinel 0 sizes count."""
    return parsed.agg(
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.avg("bytes").alias("avg_bytes"),
    )


def status_histogram(parsed: DataFrame, top: int = 100) -> DataFrame:
    counts = parsed.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, top, F.col("requests").desc(), F.col("status").asc())


def host_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def frequent_hosts(parsed: DataFrame, min_requests: int = 10, limit: int = 10) -> DataFrame:
    """The first ``limit`` hosts by host text among hosts with more than ``min_requests`` lines."""
    counts = host_counts(parsed).where(F.col("requests") > min_requests)
    return top_k(counts, limit, F.col("host").asc())


def top_error_paths(parsed: DataFrame, limit: int = 10, ok_status: int = 200) -> DataFrame:
    """Paths with the most lines whose status is not ``ok_status``."""
    errors = (
        parsed.where(F.col("status") != ok_status)
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("errors"))
    )
    return top_k(errors, limit, F.col("errors").desc(), F.col("path").asc())


def unique_host_count(lines: DataFrame) -> DataFrame:
    """Exact distinct hosts.  Replays repeat hosts, so no line de-duplication is needed."""
    return with_log_fields(lines).agg(F.count_distinct("host").alias("hosts"))


def approx_unique_host_count(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts in fixed memory per task."""
    return with_log_fields(lines).agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("approx_hosts")
    )


def approx_content_size_quantiles(
    parsed: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Greenwald-Khanna quantile sketch of ``bytes``; rank error about 1/accuracy."""
    qs = [float(q) for q in quantiles]
    sketch = parsed.agg(F.percentile_approx("bytes", qs, accuracy).alias("values"))
    return sketch.select(
        F.posexplode("values").alias("i", "bytes")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("bytes").cast("bigint").alias("bytes"),
    )


def requests_with_status(lines: DataFrame, status: int = 404) -> DataFrame:
    """Parsed distinct lines whose status equals ``status``."""
    return distinct_lines(lines, PARSED_COLUMNS, where=F.col("status") == status)


def non_ok_requests(lines: DataFrame, ok_status: int = 200) -> DataFrame:
    """Parsed distinct lines whose status is not ``ok_status`` (unparsed 0 included)."""
    return distinct_lines(lines, PARSED_COLUMNS, where=F.col("status") != ok_status)


def not_found_count(lines: DataFrame, status: int = 404) -> DataFrame:
    hits = distinct_lines(lines, ["line_id"], where=F.col("status") == status)
    return hits.agg(F.count(F.lit(1)).alias("not_found"))


def distinct_not_found_paths(lines: DataFrame, status: int = 404, limit: int = 40) -> DataFrame:
    """First ``limit`` distinct paths of ``status`` lines by path text.

    Distinct paths of distinct lines equal distinct paths of all rows, so the
    line de-duplication is skipped.
    """
    paths = with_log_fields(lines).where(F.col("status") == status).select("path")
    return top_k(paths.select("path").distinct(), limit, F.col("path").asc())


def top_not_found_paths(lines: DataFrame, status: int = 404, limit: int = 20) -> DataFrame:
    hits = distinct_lines(lines, ["path"], where=F.col("status") == status)
    counts = hits.groupBy("path").agg(F.count(F.lit(1)).alias("not_found"))
    return top_k(counts, limit, F.col("not_found").desc(), F.col("path").asc())


def _failure_flags(df: DataFrame) -> DataFrame:
    line = F.col("line")
    return df.select(
        "line_id", *[L.fails(line, f).alias(f"fail_{f}") for f in L.FIELD_PATTERNS], "source_file", "line_no", "line"
    )


def parse_failure_counts(lines: DataFrame) -> DataFrame:
    """Lines failing each field's pattern; always one row per field."""
    flags = _failure_flags(lines.select("line_id", "source_file", "line_no", "line")).drop(
        "source_file", "line_no", "line"
    ).distinct()
    fields = list(L.FIELD_PATTERNS)
    totals = flags.agg(*[F.count_if(F.col(f"fail_{f}")).alias(f) for f in fields])
    stack = ", ".join(f"'{f}', `{f}`" for f in fields)
    return totals.selectExpr(f"stack({len(fields)}, {stack}) as (field, failures)")


def parse_failure_samples(lines: DataFrame, per_field: int = 3) -> DataFrame:
    """The first ``per_field`` failing lines of each field, in file order.

    Only the order keys of failing lines are ranked; at most five times ``per_field``
    line ids are chosen and fetched back with a bounded broadcast semi-join.
    """
    fields = list(L.FIELD_PATTERNS)
    flagged = _failure_flags(lines.select("line_id", "source_file", "line_no", "line"))
    failed = flagged.select(
        "line_id",
        "source_file",
        "line_no",
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(f"fail_{f}"), F.lit(f)) for f in fields]),
                lambda x: x.isNotNull(),
            )
        ).alias("field"),
    )
    keys = smallest_distinct(failed, ["source_file", "line_no", "line_id"], per_field, group=["field"])
    keys = keys.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("field").orderBy("source_file", "line_no", "line_id")).cast("int"),
    )
    chosen = (
        lines.join(F.broadcast(keys.select("line_id").distinct()), "line_id", "left_semi")
        .select("line_id", "line")
        .distinct()
    )
    return keys.join(chosen, "line_id").select("field", "rank", "line_id", "line")


def hourly_traffic(rows: DataFrame, ok_status: int = 200, not_found_status: int = 404) -> DataFrame:
    """Per UTC event hour (null hour for lines without event time)."""
    return (
        rows.withColumn("hour", L.utc_hour(F.col("event_time")))
        .groupBy("hour")
        .agg(*traffic_measures(ok_status, not_found_status))
    )


def total_bytes() -> Column:
    """Sum of response sizes, 0 without rows and null beyond a bigint."""
    return F.coalesce(F.sum(F.col("bytes").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).try_cast("bigint")


def traffic_measures(ok_status: int = 200, not_found_status: int = 404) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("requests"),
        total_bytes().alias("bytes"),
        F.count_if(F.col("status") != ok_status).alias("errors"),
        F.count_if(F.col("status") == not_found_status).alias("not_found"),
    ]


def daily_status_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_date", "status").agg(F.count(F.lit(1)).alias("requests"))


def host_error_rates(
    parsed: DataFrame, min_requests: int = 10, ok_status: int = 200, not_found_status: int = 404
) -> DataFrame:
    counts = parsed.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != ok_status).alias("errors"),
        F.count_if(F.col("status") == not_found_status).alias("not_found"),
    )
    return counts.where(F.col("requests") > min_requests).withColumn(
        "error_share", F.col("errors") / F.col("requests")
    )


def late_line_counts(lines: DataFrame) -> DataFrame:
    """Per event date: lines, lines more than 1 hour / 1 day late, and the largest delay."""
    rows = distinct_lines(lines, ["event_time", "event_date", "received_at"]).where(
        F.col("event_time").isNotNull()
    )
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    rows = rows.withColumn("delay_us", delay)
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay_us") > 3600 * 1_000_000).alias("late_1h"),
        F.count_if(F.col("delay_us") > 86400 * 1_000_000).alias("late_1d"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def source_file_line_audit(lines: DataFrame) -> DataFrame:
    """Per source file: distinct line numbers, highest line number, gaps and replays.

    Three aggregates, each with a map-side partial step: copies collapse per
    ``(file, line_no, line_id)``, then per ``(file, line_no)``, then per file,
    so a file holding a large share of all rows is spread over tasks until its
    rows have collapsed.  A line id names one row, so distinct line ids per
    file are the distinct ``(line_no, line_id)`` pairs.
    """
    copies = lines.groupBy("source_file", "line_no", "line_id").agg(F.count(F.lit(1)).alias("copies"))
    numbers = copies.groupBy("source_file", "line_no").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("ids")
    )
    stats = numbers.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("max_line_no"),
        F.count_if(F.col("line_no") >= 1).alias("numbered"),
        F.sum("rows").cast("bigint").alias("delivered_rows"),
        F.sum("ids").cast("bigint").alias("distinct_ids"),
    )
    return stats.select(
        "source_file",
        "lines",
        "max_line_no",
        (F.greatest(F.col("max_line_no"), F.lit(0)) - F.col("numbered")).alias("missing"),
        "delivered_rows",
        (F.col("delivered_rows") - F.col("distinct_ids")).alias("replayed_rows"),
    )


def path_transitions(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Pairs of successive paths less than ``gap_seconds`` apart: how often, and for how many hosts.

    ``requests`` has ``next_path`` and ``next_event_time``.  Counting by host first spreads a common pair over tasks.
    """
    apart = F.unix_micros("next_event_time") - F.unix_micros("event_time")
    steps = requests.where(apart < gap_seconds * 1_000_000).groupBy(
        F.col("path").alias("from_path"), F.col("next_path").alias("to_path"), "host"
    ).agg(F.count(F.lit(1)).alias("n"))
    return steps.groupBy("from_path", "to_path").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("hosts"))


def path_probing(requests: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """How many different missing paths each host asked for, in all and within its busiest span.

    ``requests`` has ``host``, ``path`` and ``event_time`` (not null) of requests for missing pages; what follows
    a ``?`` is no part of the path.  A span starts at a request and ends before ``span_seconds`` later.

    A request at ``t`` puts its path into each span that starts after ``t - span`` and up to ``t``.  From the same
    path's request before it on, these starts are new, so each path counts once for any start.  Adding up
    where such ranges begin and end gives all spans' counts in order.  Ranges are cut at multiples of the span, and
    those of one instant are summed first, so a busy host's hour has a few rows per second, however many requests it makes.
    """
    span = span_seconds * 1_000_000
    times = requests.groupBy(
        "host", F.substring_index("path", "?", 1).alias("path"), F.unix_micros("event_time").alias("t")
    ).agg(F.count(F.lit(1)).alias("lines"))
    before = F.lag("t").over(Window.partitionBy("host", "path").orderBy("t"))
    t, begin = F.col("t"), F.col("begin")

    def part(at: Column) -> Column:
        return at - F.pmod(at, F.lit(span))

    def change(part_of: Column, at: Column, by: int, lines: Column, first: Column) -> Column:
        return F.struct(
            part_of.alias("part"), at.alias("at"), F.lit(by).alias("change"), lines.alias("lines"), first.alias("first")
        )

    none = F.lit(0).cast("long")
    first = F.col("before").isNull().cast("long")
    ranges = times.withColumn("before", before).withColumn("begin", F.greatest("before", t - span))
    changes = F.array(
        change(part(t), F.greatest(begin, part(t) - 1), 1, none, none),
        change(part(t), t, -1, F.col("lines"), first),
        F.when(begin < part(t), change(part(begin), begin, 1, none, none)),
    )
    instants = (
        ranges.select("host", F.inline(F.array_compact(changes)))
        .groupBy("host", "part", "at")
        .agg(F.sum("change").alias("change"), F.sum("lines").alias("lines"), F.sum("first").alias("first"))
    )
    earlier = Window.partitionBy("host", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = instants.withColumn("paths", F.sum("change").over(earlier)).where(F.col("lines") > 0)
    peak = F.max(F.struct("paths", -F.col("at")))
    return counted.groupBy("host").agg(
        F.sum("lines").alias("not_found"), F.sum("first").alias("missing_paths"), peak.alias("peak")
    ).select(
        "host", "not_found", "missing_paths", F.col("peak.paths").alias("peak_paths"),
        F.timestamp_micros(-F.col("peak.col2")).alias("peak_start"),
    )


def section_transfer(lines: DataFrame) -> DataFrame:
    """Requests and bytes per section of the site; lines that state no size count apart and change no byte figure."""
    line = F.col("line")
    rows = lines.select("line_id", L.section(L.stated_path(line)).alias("section"), L.stated_bytes(line).alias("bytes")).distinct()
    return rows.groupBy("section").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("bytes").isNull()).alias("unsized"),
        F.sum(F.col("bytes").cast("decimal(28,0)")).alias("total_bytes"),
        F.avg("bytes").alias("avg_bytes"),
        F.max("bytes").alias("max_bytes"),
    )


def retention(visits: DataFrame) -> DataFrame:
    """Of the hosts first seen in a week, how many come again in each later week.

    ``visits`` has ``host`` and ``week`` (a Monday) and may repeat them.
    """
    # the copies of a host's week collapse in each task, so a busy host has a row per week and task at most
    weeks = visits.select("host", "week").distinct()
    first = F.min("week").over(Window.partitionBy("host"))
    counts = weeks.withColumn("first_week", first).groupBy(
        "first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("hosts"))
    start = F.max(F.when(F.col("weeks_later") == 0, F.col("hosts"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("hosts") / start)
