"""Table operators: the DataFrame transformations that jobs are built from."""
