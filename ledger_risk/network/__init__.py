"""Risk analysis on the graph of token transfers between wallets."""
