"""Year-over-year comparable-site sales reporting on Spark.

The package turns point-of-sale lines into the tables a retail dashboard
needs: a weekly current-year versus prior-year comparison, a same-site
classification, an enriched weekly fact and five published dimensions.
Every operator is a plain function over DataFrames built from Spark's own
expressions, so Catalyst plans and Tungsten runs all of the work.
"""

from yoydash.config import ReportConfig

__all__ = ["ReportConfig"]
