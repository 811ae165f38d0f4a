"""Spark-native cleaning and enrichment of supplier product catalogs.

The package turns supplier stock feeds (CSV, TSV and xlsx exports with
inconsistent headers) into a staged inventory with file and row lineage,
extracts structured attributes (cut, grade, size, unit, brand, bone-in) from
abbreviated product descriptions with vocabulary-driven rules and cached model
replies, scores every record, separates clean rows from rows needing review and
reports on the result.  Every step is a ``DataFrame -> DataFrame`` function so
Catalyst can push filters, prune columns and plan shuffles across the whole job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
