"""DataFrame operators over any table with a DNS name column."""
