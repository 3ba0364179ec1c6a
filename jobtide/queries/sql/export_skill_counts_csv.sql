SELECT * EXCLUDE (added) FROM counted_skills
