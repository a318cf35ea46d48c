"""Service-quality reports and rebalancing plans for bike-share networks."""
