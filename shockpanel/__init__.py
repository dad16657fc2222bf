"""Shock-and-recovery analytics for entities tracked over time, on Spark.

Load statistical exports, clean and pivot them into an entity-by-year panel,
score each entity's shock and recovery, compare cohorts, fit trends, forecast
every series in parallel and check the quality of the results. Every step is
a function from DataFrames to a DataFrame; see the subpackages:

* :mod:`shockpanel.functions` - column expressions (labels, rounding, ratios)
* :mod:`shockpanel.sources` - raw tables, export files, published tables
* :mod:`shockpanel.operators` - staging, panel, scores, analysis, forecasts, checks
* :mod:`shockpanel.plans` - end-to-end jobs over a folder of tables
* :mod:`shockpanel.streaming` - incremental ingestion and scoring of landing files
"""

__version__ = "0.1.0"
