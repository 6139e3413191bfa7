"""sapor: catalog ingestion and master-data merging on Spark DataFrames.

The library reads paged JSON feeds and raw vendor sheets, validates and stages
their records, matches them to a master catalog by external identifier and by
natural key, updates or inserts master rows with stable surrogate ids, and keeps
the crosswalk from every data supplier's identifiers to master rows.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
