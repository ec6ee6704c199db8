"""Reports and analytics, each a function of the exports (``Tables``)."""
