"""The shop's four standard reports and their drill-down tables."""
