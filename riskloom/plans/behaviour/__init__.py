"""Loss patterns and the use of protection tools."""
