"""The traffic simulator's console log and its injected-incident lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# [incident] hh:mm:ss <scenario> :: <incident> :: <detail>
INCIDENT_LINE = r"^\[incident\] (\d{2}:\d{2}:\d{2}) ([^ ]+) :: (.*?) :: (.*)$"
SUBJECT = r"(?:card|merchant)=([^ ]*)"


def incident_log_parse(log: DataFrame) -> DataFrame:
    """Typed incident rows; other lines are skipped, repeated lines kept."""
    inc = log.where(F.col("line").rlike(INCIDENT_LINE))

    def part(i: int):
        return F.regexp_extract("line", INCIDENT_LINE, i)

    detail = part(4)
    return inc.select(
        "line_no",
        part(1).alias("clock"), part(2).alias("scenario"), part(3).alias("incident"), detail.alias("detail"),
        F.when(detail.rlike(SUBJECT), F.regexp_extract(detail, SUBJECT, 1)).alias("subject"),
    )


# The same parse as SQL over a table named incident_log (DuckDB dialect).
INCIDENT_ROWS_SQL = r"""
SELECT line_no,
       regexp_extract(line, '^\[incident\] (\d{2}:\d{2}:\d{2}) ([^ ]+) :: (.*?) :: (.*)$', 1) AS clock,
       regexp_extract(line, '^\[incident\] (\d{2}:\d{2}:\d{2}) ([^ ]+) :: (.*?) :: (.*)$', 2) AS scenario,
       regexp_extract(line, '^\[incident\] (\d{2}:\d{2}:\d{2}) ([^ ]+) :: (.*?) :: (.*)$', 3) AS incident,
       regexp_extract(line, '^\[incident\] (\d{2}:\d{2}:\d{2}) ([^ ]+) :: (.*?) :: (.*)$', 4) AS detail,
       CASE WHEN regexp_matches(regexp_extract(line, '^\[incident\] (\d{2}:\d{2}:\d{2}) ([^ ]+) :: (.*?) :: (.*)$', 4),
                                '(?:card|merchant)=([^ ]*)')
            THEN regexp_extract(regexp_extract(line, '^\[incident\] (\d{2}:\d{2}:\d{2}) ([^ ]+) :: (.*?) :: (.*)$', 4),
                                '(?:card|merchant)=([^ ]*)', 1)
       END AS subject
FROM incident_log
WHERE regexp_matches(line, '^\[incident\] (\d{2}:\d{2}:\d{2}) ([^ ]+) :: (.*?) :: (.*)$')
"""
