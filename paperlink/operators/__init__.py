"""DataFrame-to-DataFrame steps of the entity-resolution pipeline."""
