"""Models trained on journeys: Markov chains, regression, clustering, embeddings, hazard models."""
