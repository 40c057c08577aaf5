"""Dashboard tables for the overview, alert monitor and user profile."""
