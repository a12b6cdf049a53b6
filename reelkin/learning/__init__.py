"""Models trained on ratings: user and movie biases, latent factors, rankers and segments."""
