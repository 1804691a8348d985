"""End-to-end batch jobs. Each writes to its own output subdirectories and is safe to rerun."""
