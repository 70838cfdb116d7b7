"""tillstar: a Spark-native warehouse for a grocery retailer's till sales and stock.

The package turns two raw operational systems (a sales system with its catalogue,
outlets and till sales, and an inventory system with its own catalogue copy,
depots and stock batches) into a validated star schema, and answers the reports
and audits that the retail team runs over it.

Layout:
  functions/  column expressions (money, discounts, dates, company names)
  operators/  DataFrame operators (canonical ids, dedup, lookup joins, checks, sampling)
  sources/    declared schemas, readers, JDBC connectors, table storage
  plans/      the warehouse build, reports and audits as DataFrame plans
  streaming/  Structured Streaming versions of validation, dedup and totals
  jobs/       one entry function per job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
