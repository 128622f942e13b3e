"""Log jobs over the delivered access-log lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions import logs as L
from spindle.operators import sequences as S
from spindle.operators import weblog as W
from spindle.operators.ranking import with_rank
from spindle.sources import read_access_lines
from spindle.workspace import latest_snapshot, materialize, run_dir, write_snapshot

# Width of the time chunks that split one host's request sequence.
SEQUENCE_CHUNK_SECONDS = 60


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, time text, path, status and bytes of every distinct line; sentinels where a field does not match."""
    return W.parse_access_log(read_access_lines(spark, data_dir))


def log_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines and delivered rows (replays included), malformed lines counted."""
    return W.line_counts(read_access_lines(spark, data_dir))


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five distinct lines in file order, parsed, ranked 1 to 5."""
    return W.preview(read_access_lines(spark, data_dir))


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean response size over distinct lines (unreadable sizes count as 0)."""
    lines = W.distinct_lines(read_access_lines(spark, data_dir), ["bytes"])
    return W.content_size_stats(lines)


def status_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per status, the 100 most frequent (ties by status)."""
    return W.status_histogram(W.distinct_lines(read_access_lines(spark, data_dir), ["status"]))


def frequent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten hosts by host text among hosts with more than ten lines."""
    return W.frequent_hosts(W.distinct_lines(read_access_lines(spark, data_dir), ["host"]))


def top_error_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten paths with the most lines whose status is not 200."""
    lines = W.distinct_lines(
        read_access_lines(spark, data_dir), ["path", "status"], where=F.col("status") != 200
    )
    return W.top_error_paths(lines)


def unique_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct hosts."""
    return W.unique_host_count(read_access_lines(spark, data_dir))


def approx_unique_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts (about 1% relative error)."""
    return W.approx_unique_host_count(read_access_lines(spark, data_dir))


def approx_content_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size."""
    lines = W.distinct_lines(read_access_lines(spark, data_dir), ["bytes"])
    return W.approx_content_size_quantiles(lines)


def not_found_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct lines answered 404."""
    return W.not_found_count(read_access_lines(spark, data_dir))


def distinct_not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first forty distinct 404 paths by path text."""
    return W.distinct_not_found_paths(read_access_lines(spark, data_dir))


def top_not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty paths with the most 404 lines."""
    return W.top_not_found_paths(read_access_lines(spark, data_dir))


def parse_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log field, the number of lines its pattern does not match."""
    return W.parse_failure_counts(read_access_lines(spark, data_dir))


def parse_failure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log field, the first three lines in file order that its pattern does not match."""
    return W.parse_failure_samples(read_access_lines(spark, data_dir))


def non_ok_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines whose status is not 200 (unparsed statuses included)."""
    return W.non_ok_requests(read_access_lines(spark, data_dir))


def not_found_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines whose status is 404."""
    return W.requests_with_status(read_access_lines(spark, data_dir), 404)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes, errors and 404s per UTC event hour (null hour: no event time)."""
    rows = W.distinct_lines(read_access_lines(spark, data_dir), ["event_time", "bytes", "status"])
    return W.hourly_traffic(rows)


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per event date and status."""
    rows = W.distinct_lines(read_access_lines(spark, data_dir), ["event_date", "status"])
    return W.daily_status_counts(rows)


def host_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors, 404s and error share of every host with more than ten lines."""
    rows = W.distinct_lines(read_access_lines(spark, data_dir), ["host", "status"])
    return W.host_error_rates(rows)


def late_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: lines, lines over an hour and over a day late, and the largest delay."""
    return W.late_line_counts(read_access_lines(spark, data_dir))


def source_file_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server file: line numbers received, highest, missing, and replayed rows."""
    return W.source_file_line_audit(read_access_lines(spark, data_dir))


def sequence_chunks(rows: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``_seq_chunk``, the minute of a request: a busy host's sequence is spread over many tasks."""
    return rows.withColumn("_seq_chunk", F.floor(F.unix_seconds(F.col(time_col)) / SEQUENCE_CHUNK_SECONDS))


def _host_sequences(spark: SparkSession, lines: DataFrame, columns: list[str], job: str) -> DataFrame:
    """Distinct lines with an event time, written once: both
    branches of the chunked sequence operators read this table instead of
    parsing and de-duplicating the log again."""
    rows = W.distinct_lines(lines, ["host", "event_time", *columns]).where(F.col("event_time").isNotNull())
    return materialize(spark, rows, job)


def penultimate_path_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's second-to-last request (by event time, then line id)."""
    rows = W.distinct_lines(read_access_lines(spark, data_dir), ["host", "path", "event_time"])
    rows = rows.where(F.col("event_time").isNotNull())
    return S.penultimate_by_key(rows, "host", ["event_time", "line_id"], ["line_id", "path"])


def collapse_repeated_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's requests with consecutive repeats of a path removed."""
    lines = read_access_lines(spark, data_dir)
    rows = sequence_chunks(_host_sequences(spark, lines, ["path"], "collapse_repeated_paths"))
    return S.collapse_runs(
        rows, "host", ["event_time", "line_id"], "path", F.col("_seq_chunk"), columns=["line_id"]
    )


def _request_paths(lines: DataFrame) -> DataFrame:
    return W.distinct_lines(lines, ["path"], where=F.col("path") != L.TEXT_SENTINEL)


def path_char_kgrams(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Every overlapping k-code-point substring of each request path."""
    paths = _request_paths(read_access_lines(spark, data_dir))
    return S.kgrams(paths, "path", k, keys=["line_id"])


def most_frequent_path_kgram(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The commonest k-gram over all request paths (ties to the smallest gram)."""
    return S.most_frequent_kgram(_request_paths(read_access_lines(spark, data_dir)), "path", k)


def write_ingest_table(lines: DataFrame, table_path: str) -> str:
    """Write parsed, de-duplicated requests, partitioned by event date, as a new
    snapshot of the table; return the snapshot folder.

    Each run writes a complete snapshot and readers take the newest complete
    one, so rerunning after a stop gives the same table and a stopped run is
    never seen.  Lines without event time go to the null partition.  Rows are
    rebalanced by event date first, so the number of files follows the size of
    the data, and a large date is split over several tasks.
    """
    return write_snapshot(W.ingest_rows(lines).hint("rebalance", F.col("event_date")), table_path, ["event_date"])


def read_ingest_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete snapshot of the request table."""
    folder = latest_snapshot(spark, table_path)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot under {table_path}")
    return spark.read.parquet(folder).select(*W.INGEST_COLUMNS)


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed, de-duplicated request table partitioned by event date and return it."""
    table = f"{run_dir(spark, 'access_log_ingest')}/requests"
    write_ingest_table(read_access_lines(spark, data_dir), table)
    return read_ingest_table(spark, table)


REPORT_SCHEMA = "report string, rank int, item string, value double"


def _report(df: DataFrame, name: str | None, item, value) -> DataFrame:
    return df.select(
        (F.col("report") if name is None else F.lit(name)).alias("report"),
        F.col("rank").cast("int").alias("rank"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


def build_log_report(parsed: DataFrame) -> DataFrame:
    """All reports of the log job from one parsed, de-duplicated line table.

    The scalar reports (line count, size statistics, 404 count) come from one
    aggregate; each keyed report is its own partially aggregated group-by.
    """
    scalars = parsed.agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.min("bytes").cast("double").alias("min"),
        F.max("bytes").cast("double").alias("max"),
        F.avg("bytes").alias("avg"),
        F.count_if(F.col("status") == 404).cast("double").alias("not_found"),
    )
    items = scalars.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("report"),
                        F.lit(k).alias("rank"),
                        F.lit(i).cast("string").alias("item"),
                        F.col(c).alias("value"),
                    )
                    for r, k, i, c in [
                        ("line_count", 1, None, "lines"),
                        ("content_size", 1, "min", "min"),
                        ("content_size", 2, "max", "max"),
                        ("content_size", 3, "avg", "avg"),
                        ("not_found_count", 1, None, "not_found"),
                    ]
                ]
            )
        ).alias("r")
    ).select("r.*")
    scalar_reports = _report(items, None, F.col("item"), F.col("value"))

    status_counts = parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    statuses = with_rank(status_counts, 100, F.col("n").desc(), F.col("status").asc())
    status = _report(statuses, "status", F.col("status"), F.col("n"))

    hosts = W.frequent_hosts(parsed).withColumnRenamed("requests", "n")
    hosts = with_rank(hosts, 10, F.col("n").desc(), F.col("host").asc())
    frequent = _report(hosts, "frequent_host", F.col("host"), F.col("n"))

    errors = W.top_error_paths(parsed).withColumnRenamed("errors", "n")
    errors = with_rank(errors, 10, F.col("n").desc(), F.col("path").asc())
    error_path = _report(errors, "error_path", F.col("path"), F.col("n"))

    nf_lines = parsed.where(F.col("status") == 404)
    nf_paths = nf_lines.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    nf_paths = with_rank(nf_paths, 20, F.col("n").desc(), F.col("path").asc())
    nf_path = _report(nf_paths, "not_found_path", F.col("path"), F.col("n"))

    parts = [scalar_reports, status, frequent, error_path, nf_path]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def web_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line once into a table of the shared folder, then build all reports.

    The parsed table is written (not cached) so the reports survive executor
    loss and each report reads only the columns it needs.
    """
    table = f"{run_dir(spark, 'web_log_report')}/parsed"
    W.parse_access_log(read_access_lines(spark, data_dir)).write.parquet(table)
    parsed = spark.read.parquet(table)
    return build_log_report(parsed)


SESSION_GAP_SECONDS = 1800


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per host: a session ends after 30 minutes without a request.

    One row per (host, session) with its first and last event time, duration,
    requests and bytes.  Lines without an event time are left out.
    """
    rows = _host_sequences(spark, read_access_lines(spark, data_dir), ["bytes"], "host_sessions")
    numbered = S.sessionize(
        sequence_chunks(rows), "host", "event_time", "line_id", SESSION_GAP_SECONDS, F.col("_seq_chunk")
    ).drop("_seq_chunk")
    sessions = numbered.groupBy("host", "session").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("requests"),
        W.total_bytes().alias("bytes"),
    )
    return sessions.withColumn(
        "duration_seconds", (F.unix_seconds("end_time") - F.unix_seconds("start_time")).cast("bigint")
    )


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which path hosts request after which within a visit: how often, and by how many hosts."""
    rows = _host_sequences(spark, read_access_lines(spark, data_dir), ["path"], "path_transitions")
    following = S.with_next(
        sequence_chunks(rows), "host", ["event_time", "line_id"], ["path", "event_time"], F.col("_seq_chunk")
    )
    return W.path_transitions(following, SESSION_GAP_SECONDS)


def path_probing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that probe the site: different missing paths asked for, in all and within the busiest hour."""
    missing = (F.col("status") == 404) & F.col("event_time").isNotNull()
    return W.path_probing(W.distinct_lines(read_access_lines(spark, data_dir), ["host", "path", "event_time"], where=missing))


def section_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes sent per section of the site, unstated sizes apart from zeros."""
    return W.section_transfer(read_access_lines(spark, data_dir))


def host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the hosts first seen in a week, how many return in each later week."""
    lines = W.with_log_fields(read_access_lines(spark, data_dir)).where(F.col("event_time").isNotNull())
    return W.retention(lines.select("host", L.utc_monday(F.col("event_time")).alias("week")))
