"""ledgerflow: a bank-statement ledger engine on Spark.

Statement files in several formats are read into one entry shape, cleaned,
compared with the stored ledger by a tolerant duplicate rule, appended, and
reported on (monthly balances, category lines, to-do list, account digests).
Every step is a DataFrame job, so many accounts and files run at once.
"""

__version__ = "0.1.0"
