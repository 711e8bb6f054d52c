"""marketflow: Spark jobs for a market-prices and social-posts warehouse.

Subpackages: ``sources`` (landed-table readers), ``functions`` (column
expressions), ``operators`` (DataFrame steps), ``plans`` (batch jobs, loads,
exports and the table store) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
