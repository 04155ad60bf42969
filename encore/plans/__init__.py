"""The store's jobs: each builds a lazy DataFrame from store tables."""
