"""panelforge: harmonized panels of US banking and lending filings on Apache Spark.

Raw filings (mortgage applications, bank and holding-company statements,
branch deposits, deposit rates, ownership records, ZIP-level tax tables and
small-business lending lines) are parsed leniently, conformed across layout
eras, published as period-partitioned Parquet, and analysed with DataFrame
operators that keep the heavy work distributed.
"""

__version__ = "0.1.0"
