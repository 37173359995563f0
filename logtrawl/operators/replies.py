"""The fields of model diagnoses as columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("ROOT CAUSE", "SEVERITY", "IMPACT", "FIX STEPS", "PREVENTION")
SEVERITIES = ("critical", "high", "medium", "low")
LABEL = f"(?i)^({'|'.join(FIELDS)}):"
SPACE = "[\\p{IsWhite_Space}]*"
STEP_NUMBER = f"^[0-9]+\\.{SPACE}"


def structured_diagnoses(lines: DataFrame, by: str = "query_id") -> DataFrame:
    """Split each reply's lines into root cause, severity, impact, fix steps and prevention.

    A line that starts with a field's name and a colon opens the field; the
    lines after it belong to it up to the next such line. Lines before the first
    field do not count, nor does a field that is opened again. Missing fields are null, missing
    steps an empty list.
    """
    in_order = Window.partitionBy(by).orderBy("line_no")
    label = F.nullif(F.upper(F.regexp_extract("line", LABEL, 1)), F.lit(""))
    opened = lines.withColumn("label", label)
    opened = opened.withColumns({"part": F.count("label").over(in_order), "field": F.last("label", ignorenulls=True).over(in_order)})
    first = F.min("part").over(Window.partitionBy(by, "field")) == F.col("part")
    text = F.when(F.col("label").isNotNull(), F.regexp_replace("line", LABEL + SPACE, "")).otherwise(F.col("line"))
    pieces = opened.withColumns({"piece": text, "counts": first & (text != "")})

    def pieces_of(field: str) -> Column:
        own = F.when(F.col("counts") & (F.col("field") == field), F.struct("line_no", "piece"))
        return F.array_sort(F.collect_list(own)).alias(field)

    found = pieces.groupBy(by).agg(*map(pieces_of, FIELDS))
    root_cause, severity, impact, steps, prevention = (F.col(f"`{field}`.piece") for field in FIELDS)

    def joined(part: Column) -> Column:
        return F.when(F.size(part) > 0, F.array_join(part, " "))

    grade = F.lower(joined(severity))
    return found.select(
        by,
        joined(root_cause).alias("root_cause"),
        F.when(grade.isin(*SEVERITIES), grade).alias("severity"),
        joined(impact).alias("impact"),
        F.transform(steps, lambda step: F.regexp_replace(step, STEP_NUMBER, "")).alias("fix_steps"),
        joined(prevention).alias("prevention"),
    )


def incomplete(diagnoses: DataFrame) -> DataFrame:
    """Diagnoses that lack a field."""
    missing = F.size("fix_steps") == 0
    for name in ("root_cause", "severity", "impact", "prevention"):
        missing = missing | F.col(name).isNull()
    return diagnoses.where(missing)
