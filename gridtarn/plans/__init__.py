"""Jobs that build, validate, update, maintain and export the data lake."""
