"""Composed jobs: the model plan, the loaders and one runnable job per query."""
