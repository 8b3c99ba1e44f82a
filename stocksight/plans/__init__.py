"""Plans and jobs: layers composed from the operators, and the jobs that write them."""
