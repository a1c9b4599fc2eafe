"""Web-server access log jobs: parsed access events and trending pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import sliding_top_counts
from eventide.session import new_output_dir
from eventide.sources.ingest import web_log_rows
from eventide.sources.sinks import write_outputs
from eventide.sources.tables import read_table


def rank_pages(requests: DataFrame, n: int = 3, size="10 minutes", slide="5 seconds") -> DataFrame:
    """Top ``n`` URLs by requests per sliding window."""
    return sliding_top_counts(requests.select("url", "ts"), "ts", size, slide, "url", n)


def hot_pages(web_log_lines: DataFrame, n: int = 3, size="10 minutes", slide="5 seconds",
              zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Top ``n`` URLs by requests per sliding window, and the quarantine of unparseable lines.

    URLs are compared as exact text; ties rank by URL in code-point order.
    """
    valid, bad = web_log_rows(web_log_lines, zone)
    return rank_pages(valid, n, size, slide), bad


def hot_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranking of pages; unparseable lines go to a quarantine table instead of failing the job."""
    split = web_log_rows(read_table(spark, base_dir, "web_log_lines"))
    # Lines are parsed once; the ranking reads only the two columns it needs.
    requests = {name: F.col(name) for name in ("url", "ts")}
    written = write_outputs(split.tagged, new_output_dir(spark, "hot_pages"),
                            {"requests": (split.outputs["clean"][0], requests), "quarantine": split.outputs["quarantine"]})
    return rank_pages(written["requests"])


HOT_PAGES_SQL = """
WITH f AS (SELECT line_id, string_split(regexp_replace(value, ' +$', ''), ' ') AS p FROM web_log_lines),
t AS (SELECT p, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS t FROM f WHERE len(p) >= 7),
v AS (SELECT p[7] AS url, epoch(t)::BIGINT AS e FROM t
      WHERE t IS NOT NULL AND strftime(t, '%d/%m/%Y:%H:%M:%S') = p[4]),
panes AS (SELECT CAST(floor(e / 5) AS BIGINT) AS pane, url, count(*) AS c FROM v GROUP BY 1, 2),
counts AS (SELECT (pane + r.k) * 5 AS end_s, url, sum(c) AS cnt
           FROM panes CROSS JOIN range(1, 121) AS r(k) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url COLLATE "C") AS rnk FROM counts)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rnk AS INTEGER) AS rank, url, CAST(cnt AS BIGINT) AS cnt
FROM ranked WHERE rnk <= 3
"""
