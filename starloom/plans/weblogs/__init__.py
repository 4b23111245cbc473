"""Web-server logs in Common Log Format."""
