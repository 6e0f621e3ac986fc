"""Invoice validation on Apache Spark: turns scanned files into verdicts, audit rows and alerts."""

__version__ = "0.1.0"
