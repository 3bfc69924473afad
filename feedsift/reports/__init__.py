"""Reports on the collected posts and on the logs of the jobs that produced them."""
