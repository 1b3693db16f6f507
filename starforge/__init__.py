"""starforge: a retail star-schema warehouse and KPI library on Spark DataFrames.

Raw operational tables (orders, order lines, payments, shipments, web sessions,
satisfaction surveys and their masters) become a Kimball star with gapless
surrogate keys and a generated calendar, are checked for quality, and feed
sales, ticket, customer, shipping, payment and Net Promoter Score metrics.

Subpackages:

- ``sources``   declared source schemas, readers and writers
- ``functions`` column expressions (timestamps, date keys, amounts, flags, cleaning)
- ``operators`` generic DataFrame operators (keys, lookups, calendar, quality)
- ``plans``     the retail model: dimensions, facts, extensions, metrics, the build
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
