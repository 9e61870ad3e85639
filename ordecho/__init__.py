"""ordecho: find and explain repeated lab order requests with Spark.

For a report date D the engine groups order requests by a normalised patient
identity over a lookback window, refines the groups with the request change
log, enriches every reported request from the surrounding tables and stores a
labelled, highlighted report partition per date.  Everything runs as Spark
DataFrame plans; see README.md for the module map.
"""

from ordecho.config import ReportConfig

__all__ = ["ReportConfig"]
