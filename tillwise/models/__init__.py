"""Models trained on purchases: clusters, product embeddings, customer preferences and offer propensities."""
