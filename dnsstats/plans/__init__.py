"""End-to-end plans: reports, level drill-downs, the stored packet table."""
