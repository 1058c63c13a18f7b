"""Ledger jobs as DataFrame-to-DataFrame functions."""
