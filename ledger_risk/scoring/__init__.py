"""Wallet features, credit scores, score variants and reports."""
