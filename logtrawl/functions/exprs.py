"""Column expressions shared by the jobs.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtrawl.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_group(line: Column | str, pattern: str) -> Column:
    """Group 1 of the leftmost match, or null when the pattern does not match.

    Only for patterns whose group cannot match the empty string.
    """
    return F.nullif(F.regexp_extract(_col(line), pattern, 1), F.lit(""))


def is_blank(line: Column | str) -> Column:
    """True when nothing is left after removing U+0020 spaces at both ends."""
    return F.btrim(_col(line), F.lit(" ")) == F.lit("")


def timestamp_text(line: Column | str) -> Column:
    return F.coalesce(*[first_group(line, p) for p in P.TIMESTAMP_PATTERNS], F.lit(P.TIMESTAMP_DEFAULT))


def level_word(line: Column | str) -> Column:
    return F.coalesce(first_group(line, P.LEVEL_PATTERN), F.lit(P.LEVEL_DEFAULT))


def component_name(line: Column | str, app_name: Column | str) -> Column:
    return F.coalesce(*[first_group(line, p) for p in P.COMPONENT_PATTERNS], _col(app_name))


def message_body(line: Column | str) -> Column:
    """The syslog body after ``proc[pid]: `` (possibly empty), else the whole line."""
    line = _col(line)
    tail = F.regexp_extract(line, P.MESSAGE_PATTERN, 1)
    return F.when(tail == F.lit(""), line).otherwise(F.substring(tail, 3, 1 << 30))


def source_label(app_name: Column | str) -> Column:
    return F.concat(_col(app_name), F.lit(P.UPLOAD_SUFFIX))


def severity(message: Column | str, tiers=P.SEVERITY_TIERS, default=P.SEVERITY_DEFAULT) -> tuple[Column, Column]:
    """(severity, severity_rank) of a message by keyword tiers; null reads as empty."""
    text = F.lower(F.coalesce(_col(message), F.lit("")))
    name = rank = None
    for tier, tier_rank, words in tiers:
        hit = None
        for w in words:
            cond = text.contains(F.lit(w))
            hit = cond if hit is None else (hit | cond)
        name = F.when(hit, F.lit(tier)) if name is None else name.when(hit, F.lit(tier))
        rank = F.when(hit, F.lit(tier_rank)) if rank is None else rank.when(hit, F.lit(tier_rank))
    return name.otherwise(F.lit(default[0])), rank.otherwise(F.lit(default[1])).cast("int")


def incident_grade(error_count: Column | str, warn_count: Column | str) -> Column:
    e, w = _col(error_count), _col(warn_count)
    return (
        F.when(e > P.INCIDENT_ERROR_LIMIT, F.lit("CRITICAL"))
        .when(e > 0, F.lit("HIGH"))
        .when(w > P.INCIDENT_WARN_LIMIT, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamp_ntz values in seconds, microseconds as fractions."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(1_000_000.0)
