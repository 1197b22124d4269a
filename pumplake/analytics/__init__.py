"""Reports for production engineers: sensor health, trends, downtime and the pump fleet."""
