"""Dashboard reports on requests, errors, routes and networks."""
