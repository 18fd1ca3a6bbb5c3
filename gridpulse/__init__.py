"""gridpulse: parking-pressure risk analytics for 100 m grid cells on Spark.

The package turns raw parking tickets, apartment parking supply and hourly
air readings into a 24-hour risk index per region, month, cell and hour, and
publishes runs under a versioned active pointer.

Layout:
    sources    readers of the input tables and raw exports
    functions  column expressions (text cleaning, time parsing, geometry)
    operators  reusable DataFrame operators (nearest-neighbour joins,
               imputation, address matching, gates, publishing)
    plans      the jobs built from them (contract tables, risk index, reports)
    streaming  incremental demand counts over arriving tickets
    jobs       one function per job taking (spark, tables_dir)
"""

__all__ = ["REGIONS"]

REGIONS = ("pangyo", "bucheon", "pyeongchon")
