"""Win rate, funnel, cohort and sales cycle analyses not covered by the marts."""
