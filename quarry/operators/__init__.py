"""DataFrame → DataFrame operators. They never create sessions, change config or collect."""
