"""DataFrame transformations that work with any questionnaire."""
