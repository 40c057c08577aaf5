"""Jobs that build the feature table and its components."""
