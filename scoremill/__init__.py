"""Credit-card application analytics on PySpark.

Daily CSV drops are validated, staged, cleaned and joined into a fact table used to compare a pilot
scorecard with the existing one. ``scoremill.reports`` lists all built-in jobs.
"""

__version__ = "0.1.0"
