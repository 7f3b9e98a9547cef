"""A medallion architecture (bronze, silver and gold tables) on plain PySpark.

Landing files and topics are appended to bronze, validated and merged into silver, and modeled as a star schema in
gold. The package also provides data quality tests, access policies, table maintenance and platform audit reports.
"""

__version__ = "0.2.0"
