"""Model explanations for high risk scores."""
