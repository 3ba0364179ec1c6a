SELECT * FROM counted_skills
