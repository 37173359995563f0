import pytest

from logtrawl.functions import exprs as X

# Hand-made lines covering the parser's corner cases (app name "demo").
CASES = [
    ("[2024-03-05 10:00:01,250] WARN slow flush (org.demo.Store:88)",
     "2024-03-05 10:00:01,250", "WARN", "org.demo.Store", None, "Low"),
    ("2024-03-05T10:00:02.5+02:00 ERROR [db-pool] connection refused",
     "2024-03-05T10:00:02.5", "ERROR", "db-pool", None, "High"),
    ("Mar 5 10:00:03 web1 sshd[411]: Invalid user bob", "Mar 5 10:00:03", "INFO", "sshd", "Invalid user bob", "Medium"),
    ("Mar  5 10:00:04 web1 cron[7]: job done", "unknown", "INFO", "cron", "job done", "Low"),
    ("2024/03/05 10:00:05 [error] upstream timeout", "unknown", "error", "error", None, "High"),
    ("WARNING disk nearly full", "unknown", "WARNING", "demo", None, "Low"),
    ("no error seen, INFO only", "unknown", "error", "demo", None, "Low"),
    ("ERROR_CODE=7 errors=2", "unknown", "INFO", "demo", None, "Low"),
    ("sshd[9]: started", "unknown", "INFO", "demo", "started", "Low"),
    ("web1 app[3]: ", "unknown", "INFO", "app", "", "Low"),
    ("\tat org.demo.Main.run(Main.java:17)", "unknown", "INFO", "Main.java", None, "Low"),
    ("2024-03-05 10:00:06. FATAL halt", "2024-03-05 10:00:06.", "FATAL", "demo", None, "Critical"),
    ("[x] booked a room", "unknown", "INFO", "demo", None, "Critical"),
    ("request timed out", "unknown", "INFO", "demo", None, "Low"),
    ("web1 app[3]: ok\r", "unknown", "INFO", "app", "ok\r", "Low"),
    ("éerror x", "unknown", "error", "demo", None, "Low"),
    ("\t", "unknown", "INFO", "demo", None, "Low"),
    ("﻿Mar 5 10:00:03 h p[1]: x", "unknown", "INFO", "p", "x", "Low"),
    ("a b[1]: one c[2]: two", "unknown", "INFO", "b", "one c[2]: two", "Low"),
    ("INFO,ERROR", "unknown", "INFO", "demo", None, "Low"),
    ("x WARN y", "unknown", "WARN", "demo", None, "Low"),
]


def test_severity_cases(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, raw_line string")
    sev, rank = X.severity(X.message_body("raw_line"))
    out = {r["i"]: r for r in df.select("i", sev.alias("s"), rank.alias("r")).collect()}
    for i, c in enumerate(CASES):
        assert out[i]["s"] == c[5], c[0]
    more = spark.createDataFrame(
        [("invalid config caused crash",), (None,), ("Skill",), ("OUT OF MEMORY",), ("",)], "m string"
    )
    sev, rank = X.severity("m")
    got = [tuple(r) for r in more.select(sev, rank).collect()]
    assert got == [("Critical", 0), ("Low", 3), ("Critical", 0), ("Critical", 0), ("Low", 3)]
