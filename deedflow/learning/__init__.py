"""ML models for selling price, time to sell, offer acceptance and buyer behaviour."""
