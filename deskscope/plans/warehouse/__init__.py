"""Jobs that build, refresh and export the SQL warehouse."""
