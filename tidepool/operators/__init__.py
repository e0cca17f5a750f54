"""DataFrame-to-DataFrame operators; each composes with ``DataFrame.transform``."""
