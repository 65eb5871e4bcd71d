"""Entity resolution for duplicate listings of a home and spelling variants of a firm name."""
