"""Data quality checks for records that the turnout build drops, double-counts or cannot parse."""
