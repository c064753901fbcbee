"""aislekit: retail analytics for a grocery chain, built as Spark jobs.

The package turns a chain's raw feeds (stores, staff, catalog, pricing rules,
vendor offers, holiday and promotion rules, customers, till lines and labelled
cart records) into calendars, prices, restock plans, a perishable-stock ledger,
sales and customer reports, data profiles and basket-size models.

Layout:

* ``sources``    fixed table schemas, readers, writers and load checks
* ``functions``  reusable column expressions (hash draws, text parsing, dates)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      one function per job: read the tables, run the operators
* ``streaming``  Structured Streaming versions of the ingest and ledger jobs
"""

__version__ = "0.1.0"
