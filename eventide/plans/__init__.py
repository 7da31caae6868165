"""Named jobs: each reads the landed tables below a folder and returns a DataFrame."""
