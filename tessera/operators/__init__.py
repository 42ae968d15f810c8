"""DataFrame-to-DataFrame operators: ratings, graphs, matrices, clusters."""
