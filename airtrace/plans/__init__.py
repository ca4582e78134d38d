"""Jobs that update a catalog's tables, and the workflow that orchestrates them."""
