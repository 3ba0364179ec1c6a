"""Reusable DataFrame transformations that scale to large and skewed inputs."""
