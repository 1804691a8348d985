"""Analyses of the lending ledger: cleaning, validation, prices, debt, timing and activity."""
