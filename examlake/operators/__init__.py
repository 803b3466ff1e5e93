"""DataFrame-to-DataFrame operators; none collects data or changes the session."""
