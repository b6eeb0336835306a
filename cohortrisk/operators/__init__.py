"""DataFrame-to-DataFrame operators of a cohort incidence screen."""
