"""starmart: dimensional-warehouse building blocks and punctuality analytics on Spark.

The package is organised by role:

* ``functions`` - column expressions (flag parsing, banding rules, calendar and time parts);
* ``sources``   - readers and writers for raw extracts, staging tables, payloads and JDBC;
* ``operators`` - generic table operators (latest-row selection, surrogate keys, Type 1 and
  Type 2 dimension maintenance, size-checked lookups, measures, data-quality checks);
* ``plans``     - the rail punctuality warehouse built from those operators, and its reports;
* ``streaming`` - Structured Streaming versions of the fact and completion loads.

Every operator is a function from DataFrames to DataFrames; nothing is collected to the driver
except bounded metadata (partition offsets, month lists, quantile boundaries).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
