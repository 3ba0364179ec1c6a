"""Models trained on stored postings: salaries, roles, job profiles, themes and employers."""
