"""CLI entry point for `python -m ledger_risk.llm` or `spark-submit`."""

from ledger_risk.llm.cli import main

main()
