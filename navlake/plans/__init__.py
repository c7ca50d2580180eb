"""End-to-end jobs. Each takes ``(spark, root, ...)``, reads the stored tables
under ``root`` and returns a DataFrame; nothing is collected to the Spark driver.
"""

# The close of the reporting period the analysis jobs evaluate by default.
# Pass ``as_of=None`` to evaluate as of the current date instead.
REPORT_DATE = "2026-12-31"
