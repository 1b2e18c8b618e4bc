"""staylake: short-term-rental data modelling on Spark.

Landed property-management API exports (leads, orders, payments, messages,
listings, calendars, reviews) become a tested star schema through plain
DataFrame operators:

* ``functions``  - column expressions (contact cleansing, time parsing, keys)
* ``sources``    - raw tables, landed API responses and the calling-code seed
* ``operators``  - DataFrame -> DataFrame steps (staging, marts, history,
  quality checks, incremental loading)
* ``plans``      - runnable jobs: each reads a data folder and returns a result
* ``streaming``  - Structured Streaming upserts of landed raw rows
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
