"""Table builds, reports, quality rules and the refresh that composes them."""
