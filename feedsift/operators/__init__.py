"""DataFrame transformations: the building blocks of the jobs in `feedsift.plans`."""
