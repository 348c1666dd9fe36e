"""Public-procurement participation analytics on Spark.

Measures how much public procurement goes to a segment of suppliers (active
individual micro-entrepreneurs): builds the supplier registry from company
registry extracts, normalises contract supplier ids, matches the two and
computes participation shares, rankings, series and report datasets, all as
DataFrame operators.
"""

__version__ = "0.1.0"
