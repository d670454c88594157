"""skyledger: a Spark-native flight-punctuality data platform.

Raw monthly flight files and registries become typed tables, quality metrics
and a diagnostic quarantine, a star schema with one wide table, and reports,
audits and streaming jobs over them. Everything runs as DataFrame plans.
"""

__version__ = "0.1.0"
