"""Parse raw block explorer responses into validated, deduplicated and classified transactions."""
