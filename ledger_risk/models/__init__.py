"""Machine learning models for liquidation prediction, bot detection and behavioral clustering."""
