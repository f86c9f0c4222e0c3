"""invoflow: invoice-advance financing analytics on Spark DataFrames.

The package rolls invoice lines up to invoices, serves the requester and funder work queues and
searches, builds invoice documents, accrues interest, prepares debit notes and dashboards, and
applies bulk change sets (terms, status decisions, payments, read flags, accounts) that return
new tables together with rejected changes and derived notifications.

Layout:
    sources/    reading tables with declared schemas, cleaning loads, snapshots, publishing
    functions/  column expressions shared by the jobs (trimming, money sums, day counting)
    operators/  reusable DataFrame operators (latest group per key, change folding, state scans)
    plans/      the jobs themselves, one function per report or change set
    streaming/  Structured Streaming versions of the change and notification jobs
"""

__version__ = "0.1.0"
