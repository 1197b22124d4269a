-- The maintained table ends up as a full build would.
FROM $silver_readings
