"""citybeat: Spark jobs for city incident-report analytics.

The library reads an archive of crime reports and the weekly CSV exports that
follow it, converts and validates them with Spark, and runs the standard
reports over the result: counts, rankings, reporting delays, ZIP-code income
joins and geographic analyses such as distances to police stations,
nearest-station assignment, hotspots and near-repeat burglaries.

Every job is a plain function over DataFrames (or over a folder of Parquet
tables), planned by Catalyst; nothing is collected to the driver except
results of bounded size, such as model coefficients or cluster centres.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
