"""Jobs that publish tables. Each is safe to rerun, and phases skip outputs that are already up to date."""
