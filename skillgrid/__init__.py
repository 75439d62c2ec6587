"""Workforce analytics on Spark.

Loads employee and task workbook drops, validates and upserts them by business
key, and publishes the analytical marts: every employee paired with the tasks
for their position and site, and an ordered list of each employee's
competencies. Every operator is a function from DataFrames to DataFrames;
`skillgrid.jobs` wires them to the stored tables as runnable jobs.
"""

__version__ = "0.1.0"
