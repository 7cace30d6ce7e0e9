"""DataFrame operators: cohorts, demographics, states, repair, quality, analytics, identity."""
