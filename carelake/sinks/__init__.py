"""Writers: the pull target, per-site CSV files, report bundles, the run archive."""
