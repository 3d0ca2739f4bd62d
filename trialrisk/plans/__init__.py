"""Named analyses, audits and the jobs that run them over stored tables."""
