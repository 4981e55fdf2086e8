"""Ready-made jobs: each takes a session and the folder holding the input tables and
returns a DataFrame. They wire :mod:`bronzeflow.sources` to the operators."""
