"""Web server logs, parsed on read."""
