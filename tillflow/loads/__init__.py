"""Write jobs: warehouse loads, merges, summary table maintenance and exports. All are safe to rerun."""
