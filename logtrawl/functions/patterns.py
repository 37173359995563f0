"""Fixed rules of the log parser and the severity grader.

The patterns are Java regular expressions for Spark's ``regexp_extract`` and
``rlike``. They avoid ``\\s``, ``\\S``, ``\\w``, ``\\b`` and ``.`` on purpose:
those classes differ between regex engines (``.`` stops at ``\\r`` in Java,
``\\b`` and ``\\w`` change with Unicode flags), so every class is spelled out in
ASCII terms. The same text then means the same thing in Spark and in the
DuckDB statements that restate the queries.
"""

from __future__ import annotations

# Characters counted as white space by the parser: space, tab, CR, FF, VT (and LF,
# which never occurs inside a line).
WS = " \\t\\r\\f\\x0B\\n"
NOT_WS = f"[^{WS}]"

# Timestamp rules, tried in order; each returns group 1 of its leftmost match.
# 1: ISO-like date and time anywhere in the line, optional ',' or '.' and digits.
# 2: a syslog stamp (Mon d hh:mm:ss) at the very start of the line.
TIMESTAMP_PATTERNS = (
    "([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}[,.]?[0-9]*)",
    "^([A-Z][a-z]{2} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2})",
)
TIMESTAMP_DEFAULT = "unknown"

# Level words, matched case-insensitively as whole ASCII words; no match means INFO.
LEVEL_WORDS = ("TRACE", "DEBUG", "INFO", "WARN", "WARNING", "ERROR", "FATAL", "CRITICAL", "SEVERE")
LEVEL_PATTERN = "(?i)(?:^|[^A-Za-z0-9_])(" + "|".join(LEVEL_WORDS) + ")(?:[^A-Za-z0-9_]|$)"
LEVEL_DEFAULT = "INFO"

# Component rules, tried in order; the app name is the fallback.
# 1: syslog process name: "host proc[pid]:" (lazy run up to the first "[digits]:").
# 2: Java-style "(Class.name:line)".
# 3: a bracketed tag such as "[worker-1]" of two or more characters.
COMPONENT_PATTERNS = (
    f"{NOT_WS} ({NOT_WS}+?)\\[[0-9]+\\]:",
    "\\(([A-Za-z0-9_.]+):[0-9]+\\)",
    "\\[([A-Za-z][A-Za-z0-9_.\\-]+)\\]",
)

# Syslog body: everything after the first "proc[pid]: ". Group 1 keeps the ": "
# so that a match is never empty, which tells an empty body from no match.
MESSAGE_PATTERN = f"{NOT_WS}\\[[0-9]+\\](: [^\\n]*)"

# Query words for the relevance gate: runs of 3+ Unicode letters, digits or '_'.
QUERY_WORD_PATTERN = "[\\p{L}\\p{N}_]{3,}"

# Severity tiers: (name, rank, substrings of the lower-cased message). The first
# tier with a matching substring wins; a message matching none is Low.
SEVERITY_TIERS = (
    ("Critical", 0, ("fatal", "oom", "out of memory", "kill", "crash", "corrupt")),
    ("High", 1, ("connection refused", "timeout", "unreachable", "failed to connect", "broker not available")),
    ("Medium", 2, ("config", "invalid", "not found", "missing", "permission denied")),
)
SEVERITY_DEFAULT = ("Low", 3)
SEVERITY_ORDER = ("Critical", "High", "Medium", "Low")

# Incident grade from exact level counts: more than 5 ERROR rows is CRITICAL, any
# ERROR is HIGH, more than 5 WARN rows is MEDIUM, otherwise LOW.
INCIDENT_ERROR_LEVEL = "ERROR"
INCIDENT_WARN_LEVEL = "WARN"
INCIDENT_ERROR_LIMIT = 5
INCIDENT_WARN_LIMIT = 5

# Column widths of the log store, in characters.
FIELD_WIDTHS = (
    ("app_name", 256),
    ("timestamp", 64),
    ("log_level", 10),
    ("component", 256),
    ("message", 65535),
    ("source_file", 512),
)
MAX_LINE_CHARS = 65535

# Suffix that labels the source of an uploaded app's rows.
UPLOAD_SUFFIX = "_upload"

# Defaults of the search and display steps.
SEARCH_TOP_K = 50
PAGE_SIZE = 10
RECENT_ROWS = 10
REPORT_COMPONENTS = 5
PATTERN_SCAN_ROWS = 10
PATTERN_WIDTH = 100
PATTERN_COUNT = 3
