"""feedlens: data-quality monitoring of daily source feeds on Apache Spark.

Sources deliver one batch per day. feedlens validates the delivered records,
measures seven quality metrics per batch, turns threshold breaches into
incidents, keeps the incident history correct across re-runs and answers
analysts' questions about source health. Every step is a DataFrame plan, so
the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
