"""DataFrame-to-DataFrame operators: cleaning, marginals, grid, supply, demand, potential."""
