"""Protective actions, alerts and their audit trail."""
