"""Retail sales, inventory and staffing analytics on Spark.

Reports, business rules and bulk table-maintenance jobs for a store chain, written as DataFrame
transformations. Inputs are the retail tables (see ``shopfloor.sources.schemas``); every report
takes a :class:`~shopfloor.sources.tables.RetailData` and returns a lazy DataFrame.
"""

from shopfloor.sources.tables import RetailData

__all__ = ["RetailData"]
