"""DataFrame-to-DataFrame steps: cleaning, pulls, visits, reports and reconciliation."""
