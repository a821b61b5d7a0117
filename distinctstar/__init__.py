"""Exact distinct counts over a retail star schema, answered from pre-aggregates.

The costly measure is *store days*: the number of distinct (store, day) pairs
with a sale.  It cannot be summed over products or over overlapping date
ranges, so the library pre-aggregates it per (store, date range, product set)
for the product sets and date ranges that analysts commonly select, and answers
a report cell from that pre-aggregate only when the cell's selection equals a
stored one exactly.  Every other cell is counted from the fact table, and both
routes give the same number.

Everything is expressed as DataFrame operations so that Catalyst and AQE plan
the joins, shuffles and aggregations.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
