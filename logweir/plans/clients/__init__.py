"""Reports on client activity by IP address: sessions, navigation and abuse."""
