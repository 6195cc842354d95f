"""Report views for dashboards and maintenance queues for depots."""
