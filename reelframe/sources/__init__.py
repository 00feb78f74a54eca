"""Sources: the catalog tables and the delivered CSV drops."""
