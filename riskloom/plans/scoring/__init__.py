"""Jobs that apply saved models and read their logged scores."""
