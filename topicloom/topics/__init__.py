"""Latent Dirichlet allocation: fitting, inference, and reports on topics and their quality."""
