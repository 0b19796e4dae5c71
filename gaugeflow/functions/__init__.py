"""Column functions built from Spark built-ins: time, JSON and labels."""
