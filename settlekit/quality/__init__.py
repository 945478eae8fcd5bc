"""Data quality and observability: rules, gates, profiles, control totals and diagnosis."""
