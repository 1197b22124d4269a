"""Data quality audits for records that the lake's jobs would drop, duplicate or silently change."""
