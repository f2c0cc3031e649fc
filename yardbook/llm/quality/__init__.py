"""Document quality filtering: a pairwise ranker, and rules backed by gradient-boosted trees."""
