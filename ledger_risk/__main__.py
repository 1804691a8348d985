"""CLI entry point for `python -m ledger_risk` and `spark-submit`."""

from ledger_risk.cli import main

main()
