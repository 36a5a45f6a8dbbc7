"""The four marts: funnel, reps, deal scores and cohorts."""
