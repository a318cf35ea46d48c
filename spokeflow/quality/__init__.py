"""Data quality reports on feed completeness, consistency and freshness."""
