"""Text expressions: token splitting, web-log parsing and report rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing(col: Column, sep: str = " ") -> Column:
    """Drop trailing separators (a split in the log format keeps inner empty fields only)."""
    if sep == " ":
        return F.rtrim(col)
    return F.regexp_replace(col, f"(?:{_re_escape(sep)})+$", "")


def split_keep_inner(col: Column, sep: str = " ") -> Column:
    """Split on every ``sep``; inner empty fields stay, trailing separators are dropped first."""
    return F.split(strip_trailing(col, sep), _re_escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """0-based field of a split array, NULL when the array is shorter."""
    return F.get(parts, index)


def words(col: Column, sep: str = " ") -> Column:
    """Non-empty tokens of a line split on a single separator character."""
    return F.filter(F.split(col, _re_escape(sep), -1), lambda t: t != F.lit(""))


ACCESS_LOG_TIME = r"^(\d{2})/(\d{2})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$"  # dd/MM/yyyy:HH:mm:ss


def parse_log_time(col: Column, zone: str = "UTC") -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` read in ``zone``; wrong shapes and impossible dates give NULL.

    One pattern check, one split into the six numbers, and ``try_make_timestamp`` in the
    given zone, so the session's zone (and its daylight-saving gaps) plays no part.
    """
    parts = F.split(col, "[/:]", 6)

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    real = col.rlike(ACCESS_LOG_TIME) & (part(5) < 60)
    return F.when(real, F.try_make_timestamp(part(2), part(1), part(0), part(3), part(4), part(5), F.lit(zone)))


def decimal_long(col: Column) -> Column:
    """Text to bigint when it is a plain decimal integer that fits, else NULL."""
    return F.when(col.rlike(r"^-?[0-9]+$"), col.try_cast("bigint"))


def render_rank_report(window_end: Column, top: Column, key_name: str, count_name: str,
                       rule: str = "==========") -> Column:
    """One text report: a time line, one line per ranked entry, and a closing rule.

    ``top`` is an array of structs with fields ``rank``, ``key`` and ``cnt``.
    """
    from eventide.functions.time import format_utc
    lines = F.transform(
        top,
        lambda e: F.concat(F.lit("No."), e["rank"].cast("string"), F.lit(f" {key_name}="),
                           e["key"].cast("string"), F.lit(f" {count_name}="), e["cnt"].cast("string")))
    return F.concat_ws("\n", F.concat(F.lit("window end: "), format_utc(window_end)),
                       F.array_join(lines, "\n"), F.lit(rule))


def _re_escape(sep: str) -> str:
    import re
    return re.escape(sep)
