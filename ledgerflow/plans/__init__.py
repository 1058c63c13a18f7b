"""Multi-step workflows: the ledger store, imports, setup and scheduled runs."""
