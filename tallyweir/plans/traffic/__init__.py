"""Reports on service traffic volume, routes and latency."""
