"""DataFrame transformations for the shop's analytics and bookkeeping."""
