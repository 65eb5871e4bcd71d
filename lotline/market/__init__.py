"""Current market reports, with each listing deduplicated to its latest complete card."""
